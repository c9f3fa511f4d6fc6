WITH faults AS (
    SELECT site_id, 'revision_without_item' AS fault FROM all_revisions ANTI JOIN all_items USING (site_id, post_id)
    UNION ALL
    SELECT site_id, 'page_without_parent' FROM posts c
    ANTI JOIN posts p ON p.site_id = c.site_id AND p.post_id = c.post_parent AND p.post_type = 'page'
    WHERE post_type = 'page' AND post_parent <> 0
    UNION ALL
    SELECT site_id, 'post_without_author' FROM visible_posts p
    ANTI JOIN site_users u ON u.site_id = p.site_id AND user_id = post_author
    UNION ALL
    SELECT site_id, 'undated' FROM all_items WHERE visible AND (post_date IS NULL OR post_modified IS NULL)
    UNION ALL
    SELECT site_id, 'future_dated' FROM all_items
    WHERE visible AND (published_on > DATE '2024-06-30' OR modified_on > DATE '2024-06-30')
    UNION ALL
    SELECT site_id, 'meta_without_post' FROM postmeta ANTI JOIN posts USING (site_id, post_id)
    UNION ALL
    SELECT site_id, 'assignment_without_post' FROM term_relationships r
    ANTI JOIN posts p ON p.site_id = r.site_id AND post_id = object_id
    UNION ALL
    SELECT site_id, 'assignment_without_taxonomy' FROM term_relationships
    ANTI JOIN term_taxonomy USING (site_id, term_taxonomy_id)
    UNION ALL
    SELECT site_id, 'taxonomy_without_term' FROM term_taxonomy ANTI JOIN terms USING (site_id, term_id))
SELECT *, count(*) AS n_rows FROM faults GROUP BY ALL
