-- Distinct neighbours per author.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), v AS (SELECT author, row_number() OVER (ORDER BY author) AS id FROM (SELECT DISTINCT author FROM cp)), m AS (SELECT DISTINCT topic, author FROM cp), e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM m x JOIN m y ON x.topic = y.topic JOIN v a ON a.author = x.author JOIN v b ON b.author = y.author WHERE a.id > b.id), d AS (SELECT src AS u, dst AS w FROM e UNION ALL SELECT dst, src FROM e) SELECT v.id, v.author, count(d.w) AS degree FROM v LEFT JOIN d ON d.u = v.id GROUP BY v.id, v.author
