SELECT site_id, base, is_open, permalink_structure, front_page_id, blog_page_id,
       inc_authors, inc_categories, inc_tags, inc_archives, inc_custom_posts,
       mobile_sitemap, empty_author, paged, posts_per_page,
       coalesce(try_cast(regexp_extract(settings_version, '^[0-9]+') AS DOUBLE) < 3, true) AS upgraded
FROM effective_settings
