-- Single-blank split keeping leading and inner empty strings, dropping trailing ones.
SELECT line_id, label, split,
       CASE WHEN text = '' THEN ['']
            WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(text, ' '), ' ') END AS terms
FROM token_lines
