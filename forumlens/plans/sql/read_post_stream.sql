-- Records with the value as UTF-8 text.
SELECT partition, "offset", decode(value) AS value, timestamp FROM post_messages
