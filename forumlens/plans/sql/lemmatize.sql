-- Bodies with lexicon lemmas.
WITH lex AS (SELECT map(list(form), list(lemma)) AS m FROM (SELECT DISTINCT form, lemma FROM lemma_lexicon))
SELECT doc_id, CASE WHEN content IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(content, '[^\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+'), lambda t: coalesce(lex.m[t], t)), ' ') END AS content
FROM post_store, lex
