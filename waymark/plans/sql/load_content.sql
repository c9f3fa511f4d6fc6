WITH every_row AS (
    SELECT 'posts' AS table_name, site_id, true AS complete FROM posts
    UNION ALL SELECT 'postmeta', site_id, meta_key IS NOT NULL FROM postmeta
    UNION ALL SELECT 'terms', site_id, true FROM terms
    UNION ALL SELECT 'term_taxonomy', site_id, true FROM term_taxonomy
    UNION ALL SELECT 'term_relationships', site_id, true FROM term_relationships
    UNION ALL SELECT 'site_users', site_id, true FROM site_users
    UNION ALL SELECT 'extra_entries', site_id, coalesce(loc, '') <> '' FROM extra_entries)
SELECT table_name,
       CASE WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site'
            WHEN NOT complete THEN 'incomplete'
            ELSE 'loaded' END AS outcome,
       count(*) AS n_rows,
       count(DISTINCT site_id) AS n_sites
FROM every_row
GROUP BY 1, 2
