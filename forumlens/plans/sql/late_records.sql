-- Records older than the greatest timestamp before them in their partition, less ten minutes.
WITH r AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 10 MINUTES AS watermark FROM post_messages)
SELECT "partition", "offset", "timestamp", watermark,
       CAST(date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE <= watermark AS INT)
       + CAST(date_trunc('minute', "timestamp") + INTERVAL 2 MINUTES <= watermark AS INT) AS missed_windows, "value"
FROM r WHERE "timestamp" < watermark
