-- Vocabulary: the 200,000 terms with the highest total count, ids by rank (ties by term).
WITH t AS (
  SELECT line_id,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS terms
  FROM token_lines WHERE split = 'train'),
docs AS (SELECT line_id AS doc_id, terms FROM t WHERE len(terms) >= 2),
occ AS (SELECT doc_id, unnest(terms) AS term FROM docs),
vocab AS (
  SELECT term, total_count, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS term_id
  FROM (SELECT term, count(*) AS total_count FROM occ GROUP BY term)
  QUALIFY row_number() OVER (ORDER BY total_count DESC, term) <= 200000),
tf AS (SELECT doc_id, term_id, count(*) AS tf FROM occ JOIN vocab USING (term) GROUP BY doc_id, term_id),
dfreq AS (SELECT term_id, count(*) AS doc_freq FROM tf GROUP BY term_id),
idf AS (SELECT term_id, term, total_count, doc_freq,
               ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf
        FROM vocab JOIN dfreq USING (term_id))
SELECT term_id, term, total_count FROM vocab
