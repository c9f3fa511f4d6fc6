WITH members AS (
    SELECT site_id, 'site' AS kind, 0::BIGINT AS group_id, post_id, published_on, modified_on
    FROM sites LEFT JOIN visible_posts USING (site_id)
    UNION ALL
    SELECT u.site_id, 'author', user_id, post_id, published_on, modified_on
    FROM site_users u LEFT JOIN visible_posts p ON p.site_id = u.site_id AND post_author = user_id
    UNION ALL
    SELECT DISTINCT site_id, taxonomy, term_id, post_id, published_on, modified_on
    FROM term_taxonomy LEFT JOIN term_posts USING (site_id, taxonomy, term_id)
    WHERE taxonomy IN ('category', 'post_tag'))
SELECT site_id, kind, group_id,
       count(post_id) AS num_posts,
       if(kind = 'category', max(published_on), max(modified_on)) AS lastmod,
       if(num_posts = 0, 0, (DATE '2024-06-30' - min(published_on)) / num_posts) AS interval_days
FROM members
GROUP BY site_id, kind, group_id
