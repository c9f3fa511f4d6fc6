WITH fetched AS (SELECT site_id, max(ts) AS last_fetched FROM sitemap_fetches GROUP BY ALL)
SELECT s.site_id, last_fetched, count(i.ts) AS n_pending, min(i.ts) AS stale_since,
       CASE WHEN last_fetched IS NULL THEN 'never_built' WHEN n_pending > 0 THEN 'stale' ELSE 'fresh' END AS cache_state
FROM sites s
LEFT JOIN fetched USING (site_id)
LEFT JOIN cache_invalidations i ON i.site_id = s.site_id AND i.ts > coalesce(last_fetched, '-infinity')
GROUP BY s.site_id, last_fetched
HAVING last_fetched IS NOT NULL OR n_pending > 0
