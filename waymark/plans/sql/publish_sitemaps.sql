SELECT site_id, folder, status,
       (sum(n_urls) FILTER (status = 'published'))::BIGINT AS n_urls,
       (sum(strlen(document)) FILTER (status = 'published'))::BIGINT AS n_bytes
FROM site_folders
JOIN sitemap_documents USING (site_id)
GROUP BY ALL
