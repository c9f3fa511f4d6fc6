SELECT site_id, post_id, post_type, has_exclude AS spared
FROM flagged_items
WHERE visible AND NOT has_redirect AND (has_exception OR NOT has_exclude)
