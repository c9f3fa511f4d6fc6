SELECT site_id, post_id, post_type, loc, lastmod, interval_days, changefreq, priority
FROM listed_item_entries
WHERE section = 'custom'
