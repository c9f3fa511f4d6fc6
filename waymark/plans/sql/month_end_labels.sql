-- Each visible item's label at the six month ends, from the edits known on that day.
WITH dated AS (
    SELECT *, unnest(['2024-01-31', '2024-02-29', '2024-03-31', '2024-04-30', '2024-05-31', '2024-06-30'])::DATE AS as_of
    FROM all_items
    WHERE visible),
counted AS (
    SELECT as_of, i.site_id, i.post_id, post_type, published_on, count(DISTINCT revised_on) AS n
    FROM dated i
    LEFT JOIN all_revisions r
      ON r.site_id = i.site_id AND r.post_id = i.post_id AND revised_on > published_on + 2
     AND revised_on <= as_of AND revised_on > as_of - INTERVAL 1 YEAR
    WHERE published_on <= as_of
    GROUP BY ALL)
SELECT *, if(n = 0, 0, (as_of - published_on) / n) AS interval_days,
       CASE WHEN interval_days = 0 OR interval_days > 91 THEN 'yearly'
            WHEN interval_days > 14 THEN 'monthly'
            WHEN interval_days > 3.5 THEN 'weekly'
            WHEN interval_days IS NOT NULL THEN 'daily' END AS changefreq
FROM counted
