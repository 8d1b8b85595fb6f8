-- Tokens of each distinct raw line with every non-letter deleted.
SELECT doc_id, label, list_transform(tokens, lambda t: regexp_replace(t, '[^\p{L}]', '', 'g')) AS terms
FROM (SELECT DISTINCT line_id AS doc_id, label,
             regexp_extract_all(text, '[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+)*') AS tokens
      FROM comment_lines)
