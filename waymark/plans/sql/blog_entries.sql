WITH usable AS (SELECT * FROM item_permalinks ANTI JOIN exclusion_lists USING (site_id, post_id))
SELECT l.site_id, if(blog_page_id = 0, base || '/', u.loc) AS loc,
       lastmod, interval_days, changefreq, 0.8::DOUBLE AS priority, num_posts
FROM open_listings l
LEFT JOIN usable u ON u.site_id = l.site_id AND u.post_id = blog_page_id
WHERE kind = 'site' AND num_posts > 0 AND if(blog_page_id = 0, front_page_id = 0, u.loc IS NOT NULL)
