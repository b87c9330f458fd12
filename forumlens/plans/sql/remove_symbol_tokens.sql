-- Bodies without symbol-only tokens.
SELECT doc_id, CASE WHEN content IS NOT NULL THEN array_to_string(list_filter(regexp_extract_all(content, '[^\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+'), lambda t: NOT (regexp_full_match(t, '\p{P}+') OR regexp_full_match(t, '\p{Sc}+') OR regexp_full_match(t, '\p{Nd}+'))), ' ') END AS content FROM post_store
