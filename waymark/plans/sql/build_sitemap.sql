WITH parts AS (
    SELECT *, 'home' AS section, '' AS entity_key FROM home_entries
    UNION ALL BY NAME SELECT *, post_id::VARCHAR AS entity_key FROM listed_item_entries
    UNION ALL BY NAME SELECT * FROM first_listing_pages
    UNION ALL BY NAME SELECT * FROM paginate_listings
    UNION ALL BY NAME SELECT *, 'extra' AS section, loc AS entity_key FROM append_entries)
SELECT site_id, section, entity_key, coalesce(page_no, 1) AS page_no, loc, lastmod, changefreq, priority
FROM parts
