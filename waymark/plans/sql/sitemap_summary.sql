WITH levels AS (
    SELECT 'site_section' AS grain, * FROM build_sitemap
    UNION ALL SELECT 'site', * REPLACE ('all' AS section) FROM build_sitemap
    UNION ALL SELECT 'section', * REPLACE (0 AS site_id) FROM build_sitemap
    UNION ALL SELECT 'total', * REPLACE (0 AS site_id, 'all' AS section) FROM build_sitemap)
SELECT grain, site_id, section, count(*) AS n_urls, count(DISTINCT loc) AS n_distinct_urls,
       count(*) FILTER (changefreq = 'daily') AS n_daily,
       count(*) FILTER (changefreq = 'weekly') AS n_weekly,
       count(*) FILTER (changefreq = 'monthly') AS n_monthly,
       count(*) FILTER (changefreq = 'yearly') AS n_yearly,
       count(*) FILTER (lastmod BETWEEN DATE '2024-06-01' AND DATE '2024-06-30') AS n_recent,
       avg(priority) FILTER (priority BETWEEN 0 AND 1) AS mean_priority
FROM levels
GROUP BY ALL
