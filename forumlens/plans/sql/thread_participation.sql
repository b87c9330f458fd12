-- Posts, authors and implied edges per topic.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL) SELECT topic, count(*) AS posts, count(DISTINCT author) AS authors, count(DISTINCT author) * (count(DISTINCT author) - 1) // 2 AS pairs FROM cp GROUP BY topic
