-- Top 10 users by posts as two aligned arrays.
WITH c AS (SELECT u.id, u.name AS user_name, count(*) AS post_count FROM topic_posts p JOIN member_accounts u ON u.id = p.user_id GROUP BY u.id, u.name), top AS (SELECT * FROM c ORDER BY post_count DESC, user_name, id LIMIT 10) SELECT list(user_name ORDER BY post_count DESC, user_name, id) AS labels, list(post_count ORDER BY post_count DESC, user_name, id) AS data FROM top
