-- Every item, with whether it has each of the three properties that matter.
SELECT i.*,
       EXISTS (FROM postmeta m WHERE m.site_id = i.site_id AND m.post_id = i.post_id
               AND meta_key = '_redirect_url') AS has_redirect,
       EXISTS (FROM postmeta m WHERE m.site_id = i.site_id AND m.post_id = i.post_id
               AND meta_key = '_widgets_exclude') AS has_exclude,
       EXISTS (FROM postmeta m WHERE m.site_id = i.site_id AND m.post_id = i.post_id
               AND meta_key = '_widgets_exception') AS has_exception
FROM all_items i
