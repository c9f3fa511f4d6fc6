SELECT site_id, 'Sitemap: ' || base || '/sitemap.xml.gz' AS robots_line
FROM site_folders
WHERE blog_public AND status = 'published'
