SELECT request_id, ts, uri, min(site_id) AS site_id
FROM distinct_requests
JOIN effective_settings USING (host)
WHERE uri IN (home_path || '/sitemap.xml', home_path || '/sitemap.xml.gz')
GROUP BY ALL
