-- Every site's settings with the defaults filled in, and the parts of its address.
SELECT site_id,
       rtrim(home, '/') AS base,
       nullif(translate(regexp_extract(base, '^https?://([^/]*)', 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
       regexp_replace(base, '^https?://[^/]*', '') AS home_path,
       coalesce(subdomain_install, false) AS subdomain_install,
       coalesce(blog_public, true) AS blog_public,
       coalesce(debug, false) AS debug,
       coalesce(blog_public, true) OR coalesce(debug, false) AS is_open,
       coalesce(permalink_structure, '/%postname%/') AS permalink_structure,
       if(show_on_front = 'page', coalesce(page_on_front, 0), 0) AS front_page_id,
       if(show_on_front = 'page', coalesce(page_for_posts, 0), 0) AS blog_page_id,
       main_cat_id,
       coalesce(inc_authors, true) AS inc_authors,
       coalesce(inc_categories, true) AS inc_categories,
       coalesce(inc_tags, true) AS inc_tags,
       coalesce(inc_archives, true) AS inc_archives,
       coalesce(inc_custom_posts, true) AS inc_custom_posts,
       coalesce(mobile_sitemap, false) AS mobile_sitemap,
       coalesce(empty_author, false) AS empty_author,
       coalesce(paged, false) AS paged,
       coalesce(posts_per_page, 10) AS posts_per_page,
       coalesce(exclude_pages, '') AS exclude_pages,
       settings_version
FROM sites
