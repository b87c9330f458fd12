-- Fragment 0 without brace blocks.
SELECT item_id, regexp_replace(content[1], '\{[^}\n]*\}', '', 'g') AS content FROM scraped_items
