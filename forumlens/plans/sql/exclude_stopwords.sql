-- Token counts without stop words.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), stop AS (SELECT word FROM stop_words WHERE list = 'english' UNION SELECT CAST(i AS VARCHAR) FROM range(1, 11) t(i)), dc AS (SELECT DISTINCT content FROM cp) SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM dc) WHERE word NOT IN (SELECT word FROM stop) GROUP BY word
