-- Bodies of each topic, sorted and joined with a space.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL) SELECT topic, string_agg(content, ' ' ORDER BY content) AS text FROM cp GROUP BY topic
