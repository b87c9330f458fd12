-- Token counts over distinct bodies.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), dc AS (SELECT DISTINCT content FROM cp) SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM dc) GROUP BY word
