-- Posts per known user.
SELECT u.id, u.name AS user_name, count(*) AS post_count FROM topic_posts p JOIN member_accounts u ON u.id = p.user_id GROUP BY u.id, u.name
