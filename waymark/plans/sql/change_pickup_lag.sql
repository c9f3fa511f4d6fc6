WITH lags AS (
    SELECT c.site_id, (epoch_us(f.ts) - epoch_us(c.ts)) / 1e6 AS lag
    FROM content_changes c
    ASOF LEFT JOIN sitemap_fetches f ON f.site_id = c.site_id AND c.ts <= f.ts)
SELECT site_id, count(*) AS n_changes, count(lag) AS n_picked_up, median(lag) AS median_lag, max(lag) AS max_lag
FROM lags
SEMI JOIN sites USING (site_id)
GROUP BY ALL
