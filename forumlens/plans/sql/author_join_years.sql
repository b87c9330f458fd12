-- Join year per distinct (author, joinDate).
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL) SELECT author, joinDate, CASE WHEN regexp_full_match(right(joinDate, 4), '[+-]?[0-9]+') THEN TRY_CAST(right(joinDate, 4) AS INTEGER) END AS year FROM (SELECT DISTINCT author, joinDate FROM cp) ORDER BY year DESC NULLS LAST
