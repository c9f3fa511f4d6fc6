WITH custom AS (
    SELECT DISTINCT site_id, post_type, true AS is_custom
    FROM (SELECT site_id, unnest(post_types, recursive := true) FROM sites)
    WHERE is_public AND NOT is_builtin),
on_list AS (SELECT *, true AS is_excluded FROM exclusion_lists)
SELECT site_id, post_id,
       CASE WHEN base IS NULL THEN 'unknown_site'
            WHEN NOT is_open THEN 'private_site'
            WHEN post_type NOT IN ('post', 'page') AND (is_custom AND inc_custom_posts) IS NOT TRUE
                THEN 'type_not_listed'
            WHEN post_status <> 'publish' THEN 'not_published'
            WHEN NOT visible THEN 'protected'
            WHEN post_type = 'page' AND post_id IN (nullif(front_page_id, 0), nullif(blog_page_id, 0))
                THEN 'special_page'
            WHEN is_excluded THEN 'id_excluded'
            WHEN has_redirect THEN 'redirected'
            WHEN has_exclude AND NOT has_exception THEN 'hidden'
            ELSE 'listed' END AS reason
FROM flagged_items
LEFT JOIN effective_settings USING (site_id)
LEFT JOIN custom USING (site_id, post_type)
LEFT JOIN on_list USING (site_id, post_id)
