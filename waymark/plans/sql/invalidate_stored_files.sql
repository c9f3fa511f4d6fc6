SELECT file_id, site_id,
       CASE WHEN base IS NULL THEN 'site_gone'
            WHEN NOT is_open THEN 'site_private'
            WHEN stored_on < max(stored_on) OVER (PARTITION BY site_id) THEN 'superseded'
            WHEN settings_version IS NULL THEN 'unversioned'
            WHEN EXISTS (FROM accepted_saves a WHERE a.site_id = f.site_id AND epoch(ts) >= epoch(stored_on))
                THEN 'settings_saved'
            WHEN EXISTS (FROM content_changes c WHERE c.site_id = f.site_id AND epoch(ts) >= epoch(stored_on))
                THEN 'content_changed'
            ELSE 'valid' END AS verdict
FROM sitemap_files f
LEFT JOIN effective_settings USING (site_id)
