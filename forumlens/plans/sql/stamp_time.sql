-- Record timestamps as event time.
SELECT partition, "offset", timestamp AS ts FROM post_messages
