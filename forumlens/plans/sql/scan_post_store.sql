-- The post store with canonical column names.
SELECT doc_id, topic, author, joinDate AS join_date, content FROM post_store
