-- One row per page and page met on its way up, itself included at 0 steps.
WITH RECURSIVE tree AS (SELECT * FROM all_items WHERE post_type = 'page'),
walk AS (
    SELECT site_id, post_id, post_id AS met_id, post_parent AS next_id, post_name AS met_name,
           0 AS steps, [post_id] AS seen
    FROM tree
    UNION ALL
    SELECT w.site_id, w.post_id, p.post_id, p.post_parent, p.post_name, steps + 1, list_append(seen, p.post_id)
    FROM walk w
    JOIN tree p ON p.site_id = w.site_id AND p.post_id = w.next_id
    WHERE w.next_id <> 0 AND NOT list_contains(seen, p.post_id))
SELECT * FROM walk
