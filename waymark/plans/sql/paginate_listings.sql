WITH elements AS (
    SELECT site_id, unnest(page_sizes, recursive := true), generate_subscripts(page_sizes, 1) AS place
    FROM sites),
sized AS (
    SELECT l.*,
           coalesce((SELECT e.posts_per_page FROM elements e
                     WHERE e.site_id = l.site_id AND e.section = l.section AND e.posts_per_page IS NOT NULL
                       AND coalesce(e.entity_key, l.entity_key) = l.entity_key
                     ORDER BY e.entity_key IS NULL, place DESC LIMIT 1),
                    s.posts_per_page) AS size
    FROM first_listing_pages l
    JOIN effective_settings s USING (site_id)
    WHERE paged),
later AS (SELECT *, unnest(range(2, ceil(num_posts / size)::BIGINT + 1))::INT AS page_no FROM sized WHERE size > 0)
SELECT site_id, section, entity_key, page_no, loc || 'page/' || page_no || '/' AS loc,
       lastmod, changefreq, if(section = 'blog', 0.4, priority) AS priority
FROM later
