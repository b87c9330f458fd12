-- Every message of the post topic that is one JSON object, without repeated deliveries.
WITH r AS (SELECT partition, min("offset") AS "offset", timestamp AS ts, decode(value) AS s
           FROM post_messages GROUP BY partition, timestamp, value),
j AS (SELECT * FROM r WHERE json_valid(s) AND regexp_matches(s, '^[ \t\n\r]*\{'))
SELECT partition, "offset", ts, json_extract_string(s, '$.topic') AS topic, json_extract_string(s, '$.author') AS author,
       json_extract_string(s, '$.joinDate') AS joinDate,
       CASE WHEN json_type(s, '$.content') = 'ARRAY'
            THEN array_to_string(CAST(json_extract(s, '$.content') AS VARCHAR[]), ' ')
            ELSE json_extract_string(s, '$.content') END AS content
FROM j
