-- Pairs per join year.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), y AS (SELECT CASE WHEN regexp_full_match(right(joinDate, 4), '[+-]?[0-9]+') THEN TRY_CAST(right(joinDate, 4) AS INTEGER) END AS year FROM (SELECT DISTINCT author, joinDate FROM cp)) SELECT year, count(*) AS count FROM y GROUP BY year ORDER BY count DESC, year
