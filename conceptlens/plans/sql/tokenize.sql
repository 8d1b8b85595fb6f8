-- Word tokens of each distinct raw line: letter/digit runs joined by single hyphens or apostrophes.
SELECT DISTINCT line_id AS doc_id, label,
       regexp_extract_all(text, '[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+)*') AS tokens
FROM comment_lines
