-- Validated, basically cleaned crawler items.
SELECT item_id, topic, author, joinDate,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(content[1], chr(9) || chr(10), '  '), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '\{[^}\n]*\}', '', 'g'), '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS content
FROM scraped_items
WHERE topic <> '' AND author <> '' AND joinDate <> '' AND content IS NOT NULL AND len(content) > 0
