-- Authors numbered in code-point order.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), v AS (SELECT author, row_number() OVER (ORDER BY author) AS id FROM (SELECT DISTINCT author FROM cp)) SELECT author, id FROM v
