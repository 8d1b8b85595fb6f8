-- The stop set: distinct entries, verbatim.
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
