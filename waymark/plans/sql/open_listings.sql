-- The measured listings of open sites, with their label and their site's settings.
SELECT *,
       CASE WHEN interval_days = 0 OR interval_days > 91 THEN 'yearly'
            WHEN interval_days > 14 THEN 'monthly'
            WHEN interval_days > 3.5 THEN 'weekly'
            WHEN interval_days IS NOT NULL THEN 'daily' END AS changefreq
FROM listing_stats
JOIN effective_settings USING (site_id)
WHERE is_open
