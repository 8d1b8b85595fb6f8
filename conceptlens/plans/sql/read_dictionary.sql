-- Root set: text before the first blank of each line, distinct.
SELECT DISTINCT CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS root
FROM root_words
