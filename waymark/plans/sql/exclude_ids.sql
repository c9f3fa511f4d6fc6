SELECT site_id, post_id, post_type
FROM all_items
SEMI JOIN sites USING (site_id)
ANTI JOIN exclusion_lists USING (site_id, post_id)
WHERE visible
