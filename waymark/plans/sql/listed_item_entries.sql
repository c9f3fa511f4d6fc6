-- The entries of pages, posts and custom items together.
SELECT site_id, post_id, post_type, post_parent,
       if(post_type IN ('page', 'post'), post_type, 'custom') AS section,
       loc, modified_on AS lastmod, interval_days, changefreq, coalesce(priority, 0.6) AS priority
FROM all_items
JOIN exclusion_reasons USING (site_id, post_id)
JOIN item_permalinks USING (site_id, post_id)
JOIN revision_cadence USING (site_id, post_id)
LEFT JOIN page_priority USING (site_id, post_id)
WHERE reason = 'listed'
