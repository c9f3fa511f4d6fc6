WITH links AS (
    SELECT site_id, section, entity_key, loc || if(loc LIKE '%/', 'lite/', '/lite/') AS lite
    FROM build_sitemap
    JOIN effective_settings USING (site_id)
    WHERE page_no = 1 AND (section IN ('page', 'post', 'custom') OR section = 'blog' AND blog_page_id <> 0))
SELECT site_id, section, entity_key, page_no,
       coalesce(lite || if(page_no > 1, 'page/' || page_no || '/', ''), loc) AS loc,
       lite IS NOT NULL AS rewritten
FROM build_sitemap
LEFT JOIN links USING (site_id, section, entity_key)
