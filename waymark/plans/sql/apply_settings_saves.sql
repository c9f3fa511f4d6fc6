WITH winners AS (
    SELECT site_id, save_id, coalesce(ticked, []) AS ticked,
           regexp_replace(coalesce(exclude_pages, ''), '[^0-9,]', '', 'g') AS typed
    FROM accepted_saves
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, save_id DESC) = 1)
SELECT site_id, save_id,
       if(save_id IS NULL, inc_authors, list_contains(ticked, 'inc_authors')) AS inc_authors,
       if(save_id IS NULL, inc_categories, list_contains(ticked, 'inc_categories')) AS inc_categories,
       if(save_id IS NULL, inc_tags, list_contains(ticked, 'inc_tags')) AS inc_tags,
       if(save_id IS NULL, inc_archives, list_contains(ticked, 'inc_archives')) AS inc_archives,
       if(save_id IS NULL, inc_custom_posts, list_contains(ticked, 'inc_custom_posts')) AS inc_custom_posts,
       if(save_id IS NULL, mobile_sitemap, list_contains(ticked, 'mobile_sitemap')) AS mobile_sitemap,
       if(save_id IS NULL, empty_author, list_contains(ticked, 'empty_author')) AS empty_author,
       if(save_id IS NULL, exclude_pages, trim(regexp_replace(typed, ',+', ',', 'g'), ',')) AS exclude_pages
FROM effective_settings
LEFT JOIN winners USING (site_id)
