-- Cleaned lines split on single blanks and joined again with one blank.
SELECT line_id, label, split,
       CASE WHEN rtrim(text, ' ') = '' THEN '' ELSE rtrim(text, ' ') END AS text
FROM token_lines
