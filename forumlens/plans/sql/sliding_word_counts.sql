-- Word occurrences in 2-minute windows sliding by 1 minute.
WITH r AS (SELECT partition, "offset", timestamp AS ts, decode(value) AS s FROM post_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND regexp_matches(s, '^[ \t\n\r]*\{') THEN s END AS js FROM r),
d AS (SELECT partition, "offset", ts,
        json_extract_string(js, '$.topic') AS topic,
        json_extract_string(js, '$.author') AS author,
        CASE WHEN json_type(js, '$.content') = 'ARRAY'
             THEN array_to_string(CAST(json_extract(js, '$.content') AS VARCHAR[]), ' ')
             ELSE json_extract_string(js, '$.content') END AS content,
        js IS NULL AS malformed
      FROM j),
words AS (SELECT partition, "offset", ts, i - 1 AS pos, l[i] AS word
          FROM (SELECT partition, "offset", ts, l, unnest(range(1, len(l) + 1)) AS i
                FROM (SELECT partition, "offset", ts, string_split(content, ' ') AS l FROM d WHERE content IS NOT NULL))),
wc AS (SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, word, count(*) AS count
       FROM (SELECT word, unnest([date_trunc('minute', ts) - INTERVAL 1 MINUTE, date_trunc('minute', ts)]) AS window_start FROM words) GROUP BY ALL) SELECT * FROM wc
