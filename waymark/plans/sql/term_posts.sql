SELECT DISTINCT p.site_id, taxonomy, term_id, post_id, published_on, modified_on
FROM term_relationships r
JOIN term_taxonomy USING (site_id, term_taxonomy_id)
JOIN visible_posts p ON p.site_id = r.site_id AND p.post_id = r.object_id
WHERE taxonomy IN ('category', 'post_tag')
