WITH counted AS (
    SELECT site_id, post_id, count(DISTINCT revised_on) AS revision_days
    FROM recent_revisions
    GROUP BY ALL)
SELECT site_id, post_id, revision_days,
       if(revision_days = 0, 0, (DATE '2024-06-30' - published_on) / revision_days) AS interval_days,
       CASE WHEN interval_days = 0 OR interval_days > 91 THEN 'yearly'
            WHEN interval_days > 14 THEN 'monthly'
            WHEN interval_days > 3.5 THEN 'weekly'
            WHEN interval_days IS NOT NULL THEN 'daily' END AS changefreq
FROM counted
JOIN all_items USING (site_id, post_id)
