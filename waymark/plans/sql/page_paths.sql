SELECT site_id, post_id,
       '/' || coalesce(string_agg(nullif(met_name, '') || '/', '' ORDER BY steps DESC), '') AS path,
       count(*)::INT AS depth,
       arg_max(met_id, steps) AS top_id,
       arg_max(CASE WHEN next_id = 0 THEN 'root'
                    WHEN list_contains(seen, next_id) THEN 'cycle'
                    ELSE 'orphan' END, steps) AS ending
FROM page_walks
GROUP BY site_id, post_id
