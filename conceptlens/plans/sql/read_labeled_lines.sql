-- One row per distinct raw line, text as stored.
SELECT DISTINCT line_id AS doc_id, label, split, line_no, text FROM comment_lines
