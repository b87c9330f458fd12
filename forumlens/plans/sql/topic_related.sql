-- Users and posts of each topic.
WITH rel AS (SELECT p.topic_id, list(DISTINCT {'id': u.id, 'name': u.name}) AS users FROM topic_posts p JOIN member_accounts u ON u.id = p.user_id GROUP BY p.topic_id),
ps AS (SELECT topic_id, list(id ORDER BY id) AS posts FROM topic_posts GROUP BY topic_id)
SELECT t.id, t.name, coalesce(list_sort(rel.users), []) AS users, coalesce(ps.posts, []) AS posts
FROM thread_topics t LEFT JOIN rel ON rel.topic_id = t.id LEFT JOIN ps ON ps.topic_id = t.id
