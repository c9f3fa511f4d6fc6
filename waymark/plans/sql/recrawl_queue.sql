WITH urls AS (
    SELECT site_id, loc, max(lastmod) AS lastmod, max(priority) AS priority
    FROM build_sitemap
    WHERE section <> 'extra' AND lastmod <= DATE '2024-06-30'
    GROUP BY ALL),
crawls AS (SELECT loc, max(ts) AS last_crawled FROM entry_hits WHERE http_status IN (200, 304) GROUP BY loc)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY priority DESC, lastmod DESC, loc))::INT AS place,
       loc, priority, lastmod, last_crawled
FROM urls
LEFT JOIN crawls USING (loc)
WHERE last_crawled IS NULL OR epoch(last_crawled) < epoch(lastmod + 1)
QUALIFY place <= 20
