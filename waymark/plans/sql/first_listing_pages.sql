-- The entries of all listings, before pagination.
SELECT *, 'blog' AS section, '' AS entity_key FROM blog_entries
UNION ALL BY NAME SELECT *, 'category' AS section, term_id::VARCHAR AS entity_key FROM category_entries
UNION ALL BY NAME SELECT *, 'tag' AS section, term_id::VARCHAR AS entity_key FROM tag_entries
UNION ALL BY NAME SELECT *, 'author' AS section, user_id::VARCHAR AS entity_key FROM author_entries
UNION ALL BY NAME SELECT *, period_start::VARCHAR AS entity_key FROM archive_entries
