-- Bodies without stop tokens (any case).
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words WHERE list = 'nlp')
SELECT doc_id, CASE WHEN content IS NOT NULL THEN array_to_string(list_filter(regexp_extract_all(content, '[^\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+'), lambda t: NOT list_contains(stop.words, lower(t))), ' ') END AS content
FROM post_store, stop
