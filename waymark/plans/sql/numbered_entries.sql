-- Every entry with its place in its site's sitemap.
WITH keyed AS (
    SELECT *,
           list_position(['home', 'blog', 'page', 'post', 'custom', 'category', 'tag', 'author',
                          'archive_year', 'archive_month', 'archive_day', 'extra'], section) AS section_no,
           if(section IN ('page', 'post', 'custom'), entity_key, NULL)::BIGINT AS post_id,
           if(section IN ('category', 'tag'), entity_key, NULL)::BIGINT AS term_id,
           if(section = 'author', entity_key, NULL)::BIGINT AS user_id
    FROM build_sitemap)
SELECT site_id,
       row_number() OVER (
           PARTITION BY site_id
           ORDER BY section_no, post_type, post_parent, post_id, slug, term_id, user_nicename, user_id, entity_key,
                    page_no, lastmod NULLS FIRST, changefreq NULLS FIRST, priority NULLS FIRST) AS url_no,
       section, entity_key, page_no, loc, lastmod, changefreq, priority
FROM keyed
LEFT JOIN posts USING (site_id, post_id)
LEFT JOIN terms USING (site_id, term_id)
LEFT JOIN site_users USING (site_id, user_id)
