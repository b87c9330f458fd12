-- Items appended to the store unchanged.
SELECT item_id, topic, author, joinDate, content FROM scraped_items
