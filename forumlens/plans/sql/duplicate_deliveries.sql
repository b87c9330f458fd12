-- Records repeating an earlier record's value and timestamp, with the first one.
WITH r AS (SELECT partition, "offset", value, timestamp,
                  first_value(partition) OVER w AS first_partition,
                  first_value("offset") OVER w AS first_offset
           FROM post_messages
           WINDOW w AS (PARTITION BY value, timestamp ORDER BY partition, "offset"))
SELECT partition, "offset", first_partition, first_offset FROM r
WHERE (partition, "offset") <> (first_partition, first_offset)
