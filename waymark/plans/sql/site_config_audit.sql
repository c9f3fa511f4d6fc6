WITH shown AS (SELECT site_id, list(post_id) AS ids FROM all_items WHERE visible AND post_type = 'page' GROUP BY ALL),
findings AS (
    SELECT site_id,
           unnest([if(NOT blog_public, 'private', NULL),
                   if(host IS NULL, 'no_host', NULL),
                   if(permalink_structure = '', 'plain_permalinks', NULL),
                   if(contains(regexp_replace(permalink_structure, '%(year|monthnum|day|postname|post_id)%', '', 'g'), '%'),
                      'unknown_token', NULL),
                   if(front_page_id <> 0 AND list_contains(ids, front_page_id) IS NOT TRUE, 'bad_front_page', NULL),
                   if(blog_page_id <> 0 AND list_contains(ids, blog_page_id) IS NOT TRUE, 'bad_blog_page', NULL)
                  ]) AS finding
    FROM effective_settings
    LEFT JOIN shown USING (site_id)
    UNION ALL
    SELECT site_id, 'stale_exclusions' FROM exclusion_lists ANTI JOIN all_items USING (site_id, post_id))
SELECT *, count(*) AS n_cases FROM findings WHERE finding IS NOT NULL GROUP BY ALL
