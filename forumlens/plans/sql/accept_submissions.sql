-- Submission checks with errors per field.
WITH s AS (SELECT submission_id,
  list_filter([CASE WHEN content IS NULL OR regexp_full_match(content, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]*') THEN 'content' END,
               CASE WHEN t.id IS NULL THEN 'topic' END,
               CASE WHEN u.id IS NULL THEN 'user' END], lambda x: x IS NOT NULL) AS errors
FROM post_submissions p LEFT JOIN thread_topics t ON t.id = p.topic_id LEFT JOIN member_accounts u ON u.id = p.user_id)
SELECT submission_id, len(errors) = 0 AS accepted, errors FROM s
