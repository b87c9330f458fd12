-- Lower-case word tokens of each body.
SELECT doc_id, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS tokens FROM post_store
