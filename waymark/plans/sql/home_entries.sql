SELECT s.site_id, base || '/' AS loc, post_modified::DATE AS lastmod, 'daily' AS changefreq, 0.8::DOUBLE AS priority
FROM effective_settings s
LEFT JOIN posts p ON p.site_id = s.site_id AND p.post_id = s.front_page_id
WHERE is_open AND front_page_id <> 0
