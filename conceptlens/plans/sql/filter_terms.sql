-- Tokens longer than two code points, not stop words (exact), all letters; then lower-cased.
WITH toks AS (
  SELECT DISTINCT line_id AS doc_id, label,
         regexp_extract_all(text, '[\p{L}\p{N}]+(?:[-''][\p{L}\p{N}]+)*') AS tokens
  FROM comment_lines),
stops AS (SELECT list(DISTINCT word) AS words FROM stop_words)
SELECT doc_id, label,
       list_transform(list_filter(tokens, lambda t: length(t) > 2 AND NOT list_contains(stops.words, t)
                                         AND regexp_full_match(t, '\p{L}+')), lambda t: lower(t)) AS terms
FROM toks, stops
