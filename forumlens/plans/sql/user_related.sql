-- Topics and posts of each user.
WITH rel AS (SELECT p.user_id, list(DISTINCT {'id': t.id, 'name': t.name}) AS topics FROM topic_posts p JOIN thread_topics t ON t.id = p.topic_id GROUP BY p.user_id),
ps AS (SELECT user_id, list(id ORDER BY id) AS posts FROM topic_posts GROUP BY user_id)
SELECT u.id, u.name, coalesce(list_sort(rel.topics), []) AS topics, coalesce(ps.posts, []) AS posts
FROM member_accounts u LEFT JOIN rel ON rel.user_id = u.id LEFT JOIN ps ON ps.user_id = u.id
