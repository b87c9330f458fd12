-- Per hour of the post topic, the ten words most over-represented against all earlier hours.
WITH r AS (SELECT DISTINCT partition, timestamp AS ts, decode(value) AS s FROM post_messages),
j AS (SELECT ts, s AS js FROM r WHERE json_valid(s) AND regexp_matches(s, '^[ \t\n\r]*\{')),
p AS (SELECT row_number() OVER () AS post, date_trunc('hour', ts) AS hour,
        CASE WHEN json_type(js, '$.content') = 'ARRAY'
             THEN array_to_string(CAST(json_extract(js, '$.content') AS VARCHAR[]), ' ')
             ELSE json_extract_string(js, '$.content') END AS content FROM j),
posts AS MATERIALIZED (SELECT * FROM p WHERE content IS NOT NULL AND hour IS NOT NULL),
hours AS (SELECT hour, n AS c, sum(n) OVER (ORDER BY hour) - n AS d FROM (SELECT hour, count(*) AS n FROM posts GROUP BY hour)),
stop AS (SELECT word FROM stop_words WHERE list = 'english' AND word IS NOT NULL UNION SELECT CAST(i AS VARCHAR) FROM range(1, 11) t(i)),
words AS (SELECT DISTINCT post, hour, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM posts),
n AS (SELECT hour, word, count(*) AS a FROM words WHERE word NOT IN (SELECT word FROM stop) GROUP BY hour, word),
h AS (SELECT hour, word, a, sum(a) OVER (PARTITION BY word ORDER BY hour) - a AS b FROM n),
s AS (SELECT hour, word, a, b, 2 * (a * ln(a / (c * ((a + b) / (c + d))))
        + CASE WHEN b > 0 THEN b * ln(b / (d * ((a + b) / (c + d)))) ELSE 0 END) AS score
      FROM h JOIN hours USING (hour) WHERE d > 0 AND a * d > b * c),
k AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY score DESC, word) AS INTEGER) AS rank, word,
        a AS posts, CAST(b AS BIGINT) AS earlier_posts, score FROM s)
SELECT * FROM k WHERE rank <= 10
