WITH weighed AS (
    SELECT *, (SELECT count(*) FROM posts c
               WHERE c.site_id = p.site_id AND c.post_parent = p.post_id
                 AND c.post_type = 'page' AND c.post_status = 'publish') AS n_children
    FROM all_items p
    WHERE visible AND post_type = 'page')
SELECT site_id, post_id, n_children, if(post_parent = 0 OR n_children > 0, 0.4, 0.8)::DOUBLE AS priority
FROM weighed
