SELECT l.site_id, user_id, base || '/author/' || user_nicename || '/' AS loc,
       lastmod, interval_days, changefreq, 0.2::DOUBLE AS priority, num_posts
FROM open_listings l
JOIN site_users u ON u.site_id = l.site_id AND user_id = group_id
WHERE kind = 'author' AND inc_authors AND is_author AND (num_posts > 0 OR empty_author)
