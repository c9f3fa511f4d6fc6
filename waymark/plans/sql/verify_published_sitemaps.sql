SELECT site_id, url_no, loc, lastmod,
       if(mobile_sitemap, NULL, nullif(changefreq, '')) AS changefreq,
       if(mobile_sitemap, NULL, priority) AS priority
FROM numbered_entries
JOIN site_folders USING (site_id)
WHERE status = 'published'
