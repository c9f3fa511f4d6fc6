WITH RECURSIVE targets AS (
    SELECT site_id, post_id, min(meta_value) AS loc
    FROM postmeta SEMI JOIN item_permalinks USING (site_id, post_id)
    WHERE meta_key = '_redirect_url' AND meta_value <> ''
    GROUP BY ALL),
owners AS (SELECT site_id, loc, min(post_id) AS next_id FROM item_permalinks GROUP BY ALL),
links AS (SELECT * FROM targets LEFT JOIN owners USING (site_id, loc)),
walk AS (
    SELECT site_id, post_id, loc, next_id, [post_id] AS seen FROM links
    UNION ALL
    SELECT w.site_id, w.post_id, l.loc, l.next_id, list_append(seen, l.post_id)
    FROM walk w JOIN links l ON l.site_id = w.site_id AND l.post_id = w.next_id
    WHERE NOT list_contains(seen, l.post_id))
SELECT site_id, post_id,
       CASE WHEN next_id IS NULL THEN 'outside' WHEN list_contains(seen, next_id) THEN 'loop' ELSE 'item' END AS outcome,
       if(outcome = 'loop', NULL, len(seen))::INT AS hops,
       if(outcome = 'loop', NULL, loc) AS final_url,
       if(outcome = 'item', next_id, NULL) AS final_post_id
FROM walk
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY site_id, post_id)
