SELECT w.site_id, w.post_id, arg_min(met_id, steps) AS ancestor_id, arg_min(post_status, steps) AS ancestor_status,
       min(steps) AS steps_up, count(*)::INT AS n_hidden
FROM page_walks w
JOIN page_entries USING (site_id, post_id)
JOIN all_items a ON a.site_id = w.site_id AND a.post_id = met_id
WHERE NOT visible
GROUP BY w.site_id, w.post_id
