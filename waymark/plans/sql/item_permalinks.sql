WITH marked AS (
    -- Tokens get delimiters of their own first, so that two cannot share a percent sign.
    SELECT *, regexp_replace(permalink_structure, '%(year|monthnum|day|postname|post_id)%', '«\1»', 'g') AS shape
    FROM effective_settings)
SELECT site_id, post_id,
       base || CASE
           WHEN post_type = 'page' THEN path
           WHEN post_type <> 'post' THEN '/' || post_type || '/' || post_name || '/'
           WHEN shape = '' OR post_name = '' OR post_date IS NULL THEN '/?p=' || post_id
           ELSE shape.replace('«year»', strftime(post_date, '%Y'))
                     .replace('«monthnum»', strftime(post_date, '%m'))
                     .replace('«day»', strftime(post_date, '%d'))
                     .replace('«post_id»', post_id::VARCHAR)
                     .replace('«postname»', post_name) END AS loc
FROM all_items
JOIN marked USING (site_id)
LEFT JOIN page_paths USING (site_id, post_id)
