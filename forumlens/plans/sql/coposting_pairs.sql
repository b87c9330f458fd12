-- Ordered author pairs sharing a topic.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), m AS (SELECT DISTINCT topic, author FROM cp) SELECT DISTINCT x.author AS src_author, y.author AS dst_author FROM m x JOIN m y ON x.topic = y.topic
