WITH in_cycle AS (SELECT site_id, post_id AS met_id FROM page_walks WHERE next_id = post_id AND next_id <> 0),
trapped AS (
    SELECT site_id, post_id, min(met_id) AS cycle_id, min(steps) = 0 AS is_member
    FROM page_walks JOIN in_cycle USING (site_id, met_id)
    GROUP BY site_id, post_id)
SELECT site_id, cycle_id, count(*) FILTER (is_member) AS cycle_length, count(*) FILTER (NOT is_member) AS n_below,
       count(*) FILTER (visible) AS n_visible
FROM trapped
JOIN all_items USING (site_id, post_id)
GROUP BY ALL
