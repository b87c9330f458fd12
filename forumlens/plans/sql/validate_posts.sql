-- First missing required field of each stored post.
SELECT doc_id, topic, author, joinDate, content,
  CASE WHEN topic IS NULL OR topic = '' THEN 'topic'
       WHEN author IS NULL OR author = '' THEN 'author'
       WHEN joinDate IS NULL OR joinDate = '' THEN 'joinDate'
       WHEN content IS NULL OR content = '' THEN 'content' END AS reject_reason
FROM post_store
