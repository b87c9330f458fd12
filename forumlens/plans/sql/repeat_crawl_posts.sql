-- Stored posts repeating an earlier post's four fields, with the first doc_id.
WITH r AS (SELECT doc_id, min(doc_id) OVER (PARTITION BY topic, author, joinDate, content) AS first_doc_id
           FROM post_store)
SELECT doc_id, first_doc_id FROM r WHERE doc_id <> first_doc_id
