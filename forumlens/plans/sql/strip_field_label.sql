-- Text between the first and second colon-space of the content field.
SELECT partition, "offset", CASE WHEN position(': ' IN l[3]) > 0 THEN string_split(l[3], ': ')[2] END AS text
FROM (SELECT partition, "offset", string_split(decode(value), '",') AS l FROM post_messages)
