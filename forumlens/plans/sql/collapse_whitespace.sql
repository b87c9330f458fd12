-- Whitespace runs collapsed, ends trimmed.
SELECT doc_id, regexp_replace(regexp_replace(content, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS content FROM post_store
