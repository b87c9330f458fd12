-- Post messages decoded as JSON objects; malformed ones flagged.
WITH r AS (SELECT partition, "offset", timestamp AS ts, decode(value) AS s FROM post_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND regexp_matches(s, '^[ \t\n\r]*\{') THEN s END AS js FROM r),
d AS (SELECT partition, "offset", ts,
        json_extract_string(js, '$.topic') AS topic,
        json_extract_string(js, '$.author') AS author,
        CASE WHEN json_type(js, '$.content') = 'ARRAY'
             THEN array_to_string(CAST(json_extract(js, '$.content') AS VARCHAR[]), ' ')
             ELSE json_extract_string(js, '$.content') END AS content,
        js IS NULL AS malformed
      FROM j) SELECT * FROM d
