SELECT site_id, post_id, post_type, post_parent, post_author, post_name, post_date, modified_on AS lastmod
FROM all_items
JOIN effective_settings USING (site_id)
WHERE visible AND is_open
