-- Triangle total, average per author and distinct triangles.
WITH cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), v AS (SELECT author, row_number() OVER (ORDER BY author) AS id FROM (SELECT DISTINCT author FROM cp)), m AS (SELECT DISTINCT topic, author FROM cp), e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM m x JOIN m y ON x.topic = y.topic JOIN v a ON a.author = x.author JOIN v b ON b.author = y.author WHERE a.id > b.id), tri AS (SELECT e1.src AS a, e1.dst AS b, e2.dst AS c FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e1.src AND e3.dst = e2.dst) SELECT 3 * (SELECT count(*) FROM tri) AS total, CASE WHEN (SELECT count(*) FROM v) > 0 THEN CAST(3 * (SELECT count(*) FROM tri) AS DOUBLE) / (SELECT count(*) FROM v) END AS average, (SELECT count(*) FROM tri) AS triangles
