-- Messages split on quote-comma into three fields.
SELECT partition, "offset", l[1] AS topic, l[2] AS author, l[3] AS content
FROM (SELECT partition, "offset", string_split(decode(value), '",') AS l FROM post_messages)
