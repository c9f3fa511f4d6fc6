WITH moved AS (
    SELECT site_id, post_id, loc AS old_loc,
           CASE WHEN section <> 'post' THEN loc
                WHEN post_name = '' OR post_date IS NULL THEN base || '/?p=' || post_id
                ELSE base || '/' || post_name || '/' END AS new_loc
    FROM listed_item_entries
    JOIN posts USING (site_id, post_id)
    JOIN effective_settings USING (site_id))
SELECT *, count(*) OVER (PARTITION BY site_id, new_loc) > 1 AS collides
FROM moved
QUALIFY old_loc <> new_loc
