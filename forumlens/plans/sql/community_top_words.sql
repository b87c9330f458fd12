-- Ten most frequent non-stop words per component.
WITH RECURSIVE cp AS (SELECT * FROM post_store WHERE topic IS NOT NULL AND author IS NOT NULL AND joinDate IS NOT NULL AND content IS NOT NULL), v AS (SELECT author, row_number() OVER (ORDER BY author) AS id FROM (SELECT DISTINCT author FROM cp)), m AS (SELECT DISTINCT topic, author FROM cp), e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM m x JOIN m y ON x.topic = y.topic JOIN v a ON a.author = x.author JOIN v b ON b.author = y.author WHERE a.id > b.id), d AS (SELECT src AS u, dst AS w FROM e UNION ALL SELECT dst, src FROM e), walk(id, comp) AS (SELECT id, id FROM v UNION SELECT d.w, walk.comp FROM walk JOIN d ON d.u = walk.id),
comps AS (SELECT id, min(comp) AS component FROM walk GROUP BY id), stop AS (SELECT word FROM stop_words WHERE list = 'english' UNION SELECT CAST(i AS VARCHAR) FROM range(1, 11) t(i)),
bodies AS (SELECT DISTINCT comps.component, cp.content FROM cp JOIN v USING (author) JOIN comps USING (id)),
c AS (SELECT component, word, count(*) AS count FROM (SELECT component, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM bodies) WHERE word NOT IN (SELECT word FROM stop) GROUP BY component, word),
r AS (SELECT component, CAST(row_number() OVER (PARTITION BY component ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10
