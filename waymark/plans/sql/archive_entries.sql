WITH grains(section, shape, live_days) AS (
    VALUES ('archive_year', '/%Y/', 450), ('archive_month', '/%Y/%m/', 45), ('archive_day', '/%Y/%m/%d/', 10))
SELECT site_id, section, period_start, base || left(strftime(period_start, '/%Y/%m/%d/'), len(shape) + 2) AS loc,
       lastmod,
       if(DATE '2024-06-30' - period_start > live_days, 0, (DATE '2024-06-30' - first_published) / num_posts)
           AS interval_days,
       CASE WHEN interval_days = 0 OR interval_days > 91 THEN 'yearly'
            WHEN interval_days > 14 THEN 'monthly'
            WHEN interval_days > 3.5 THEN 'weekly'
            WHEN interval_days IS NOT NULL THEN 'daily' END AS changefreq,
       0.1::DOUBLE AS priority, num_posts
FROM archive_stats
JOIN grains USING (section)
JOIN effective_settings USING (site_id)
WHERE is_open AND inc_archives
