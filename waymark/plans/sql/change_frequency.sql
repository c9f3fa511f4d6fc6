SELECT site_id, section, post_id::VARCHAR AS entity_key, loc, interval_days, changefreq
FROM listed_item_entries
UNION ALL
SELECT site_id, section, entity_key, loc, interval_days, changefreq
FROM first_listing_pages
