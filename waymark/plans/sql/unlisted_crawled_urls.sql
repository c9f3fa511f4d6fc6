WITH owned AS (
    SELECT request_id, ts, uri, site_id, home_path
    FROM distinct_requests
    JOIN effective_settings USING (host)
    WHERE http_status = 200 AND starts_with(uri, home_path || '/')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY length(home_path) DESC, site_id) = 1),
listed AS (SELECT site_id, request_id FROM build_sitemap JOIN entry_hits USING (loc))
SELECT site_id, uri, count(*) AS n_requests, max(ts) AS last_ts
FROM owned
ANTI JOIN listed USING (site_id, request_id)
WHERE uri NOT IN (home_path || '/robots.txt', home_path || '/sitemap.xml', home_path || '/sitemap.xml.gz')
GROUP BY ALL
