-- Cohorts per component.
WITH RECURSIVE cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), v AS (SELECT author, row_number() OVER (ORDER BY author) AS id FROM (SELECT DISTINCT author FROM cp)), m AS (SELECT DISTINCT topic, author FROM cp), e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM m x JOIN m y ON x.topic = y.topic JOIN v a ON a.author = x.author JOIN v b ON b.author = y.author WHERE a.id > b.id), d AS (SELECT src AS u, dst AS w FROM e UNION ALL SELECT dst, src FROM e), walk(id, comp) AS (SELECT id, id FROM v UNION SELECT d.w, walk.comp FROM walk JOIN d ON d.u = walk.id),
comps AS (SELECT id, min(comp) AS component FROM walk GROUP BY id),
y AS (SELECT author, CASE WHEN regexp_full_match(right(joinDate, 4), '[+-]?[0-9]+') THEN TRY_CAST(right(joinDate, 4) AS INTEGER) END AS year FROM (SELECT DISTINCT author, joinDate FROM cp))
SELECT comps.component, count(CASE WHEN y.year >= 2011 THEN 1 END) AS younger, count(CASE WHEN y.year < 2011 THEN 1 END) AS older
FROM comps JOIN v USING (id) LEFT JOIN y USING (author) GROUP BY comps.component
