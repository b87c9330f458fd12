-- Distinct authors of complete posts.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL) SELECT DISTINCT author FROM cp
