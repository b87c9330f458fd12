-- Crawler items cleaned basically, then stop tokens, symbol tokens and lemmas on single-space tokens.
WITH basic AS (SELECT item_id, topic, author, joinDate,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(content[1], chr(9) || chr(10), '  '), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '\{[^}\n]*\}', '', 'g'), '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS content
FROM scraped_items
WHERE topic <> '' AND author <> '' AND joinDate <> '' AND content IS NOT NULL AND len(content) > 0),
stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words WHERE list = 'nlp'),
lex AS (SELECT map(list(form), list(lemma)) AS m FROM (SELECT DISTINCT form, lemma FROM lemma_lexicon))
SELECT item_id, topic, author, joinDate,
  array_to_string(list_transform(
    list_filter(list_filter(string_split(content, ' '), lambda t: NOT list_contains(stop.words, lower(t))),
                lambda t: NOT (regexp_full_match(t, '\p{P}+') OR regexp_full_match(t, '\p{Sc}+') OR regexp_full_match(t, '\p{Nd}+'))),
    lambda t: coalesce(lex.m[t], t)), ' ') AS content
FROM basic, stop, lex
