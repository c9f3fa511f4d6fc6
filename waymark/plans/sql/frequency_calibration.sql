WITH outcomes AS (
    SELECT post_type, changefreq,
           (SELECT count(DISTINCT revised_on) FROM all_revisions r
            WHERE r.site_id = l.site_id AND r.post_id = l.post_id
              AND revised_on BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') AS later_days
    FROM month_end_labels l
    WHERE as_of = DATE '2024-03-31')
SELECT post_type, changefreq, count(*) AS n_items, count(*) FILTER (later_days > 0) AS n_revised,
       avg(later_days) AS mean_later_days
FROM outcomes
GROUP BY ALL
