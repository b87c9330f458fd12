-- Author window counts of closed windows.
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
ac AS (SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, author, count(*) AS count
       FROM (SELECT author, unnest([date_trunc('minute', ts) - INTERVAL 1 MINUTE, date_trunc('minute', ts)]) AS window_start FROM d) GROUP BY ALL) SELECT author, count, window_start AS start, window_end AS "end", (SELECT max(timestamp) FROM post_messages) AS now FROM ac WHERE window_end < (SELECT max(timestamp) FROM post_messages)
