-- Bag union of the per-class training corpora (one row per distinct line).
SELECT DISTINCT line_id AS doc_id, label, text FROM comment_lines WHERE split = 'train' AND label = 'sara'
UNION ALL
SELECT DISTINCT line_id AS doc_id, label, text FROM comment_lines WHERE split = 'train' AND label = 'normal'
