-- The first of all stored posts with the same four fields.
SELECT doc_id, topic, author, "joinDate", content FROM post_store
QUALIFY row_number() OVER (PARTITION BY topic, author, "joinDate", content ORDER BY doc_id) = 1
