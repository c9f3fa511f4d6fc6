WITH backed AS (
    SELECT site_id, replace(taxonomy, 'post_', '') AS section, term_id::VARCHAR AS entity_key
    FROM term_posts JOIN post_entries USING (site_id, post_id)
    UNION
    SELECT site_id, 'author', post_author::VARCHAR FROM posts JOIN post_entries USING (site_id, post_id))
SELECT site_id, section, coalesce(term_id, user_id) AS entity_id, loc, num_posts
FROM first_listing_pages
ANTI JOIN backed USING (site_id, section, entity_key)
WHERE section IN ('category', 'tag', 'author')
