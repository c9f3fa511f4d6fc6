SELECT site_id, post_id, loc, lastmod, interval_days, changefreq, priority
FROM listed_item_entries
WHERE section = 'page'
