SELECT 'sites' AS table_name, count(*) AS n_rows FROM sites
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'postmeta', count(*) FROM postmeta
UNION ALL SELECT 'terms', count(*) FROM terms
UNION ALL SELECT 'term_taxonomy', count(*) FROM term_taxonomy
UNION ALL SELECT 'term_relationships', count(*) FROM term_relationships
UNION ALL SELECT 'site_users', count(*) FROM site_users
UNION ALL SELECT 'extra_entries', count(*) FROM extra_entries
