-- Posts with topic and author names.
SELECT p.id AS post_id, t.name AS topic, u.name AS author, p.content FROM topic_posts p JOIN thread_topics t ON t.id = p.topic_id JOIN member_accounts u ON u.id = p.user_id
