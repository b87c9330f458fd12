-- Fragments with tabs and newlines as spaces, stripped.
SELECT item_id, list_transform(content, lambda x: regexp_replace(translate(x, chr(9) || chr(10), '  '), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS content FROM scraped_items
