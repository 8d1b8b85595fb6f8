-- Training documents: training lines whose term array has two or more elements.
WITH t AS (
  SELECT line_id, label,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS terms
  FROM token_lines WHERE split = 'train')
SELECT line_id AS doc_id, label, terms FROM t WHERE len(terms) >= 2
