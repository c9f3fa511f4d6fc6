WITH recounted AS (
    SELECT t.site_id, t.term_taxonomy_id, term_count, count(post_id) AS actual_count
    FROM term_taxonomy t
    LEFT JOIN term_relationships USING (site_id, term_taxonomy_id)
    LEFT JOIN posts p ON p.site_id = t.site_id AND post_id = object_id AND post_type = 'post' AND post_status = 'publish'
    WHERE taxonomy IN ('category', 'post_tag')
    GROUP BY ALL)
SELECT *, CASE WHEN term_count <= 0 AND actual_count > 0 THEN 'wrongly_hidden'
               WHEN term_count > 0 AND actual_count = 0 THEN 'wrongly_listed'
               ELSE 'harmless' END AS effect
FROM recounted
WHERE term_count <> actual_count
