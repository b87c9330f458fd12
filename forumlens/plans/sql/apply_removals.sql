-- Posts left after removing users and topics.
SELECT id, content, topic_id, user_id FROM topic_posts
WHERE user_id NOT IN (SELECT entity_id FROM removals WHERE entity = 'user')
  AND topic_id NOT IN (SELECT entity_id FROM removals WHERE entity = 'topic')
