SELECT DISTINCT l.site_id, t.term_id, base || '/category/' || slug || '/' AS loc,
       lastmod, interval_days, changefreq, 0.2::DOUBLE AS priority, num_posts
FROM open_listings l
JOIN terms t ON t.site_id = l.site_id AND t.term_id = group_id
JOIN term_taxonomy x ON x.site_id = l.site_id AND x.term_id = group_id AND taxonomy = kind
WHERE kind = 'category' AND inc_categories AND term_count > 0 AND group_id IS DISTINCT FROM main_cat_id
