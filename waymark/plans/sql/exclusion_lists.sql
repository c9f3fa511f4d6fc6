-- One row per site and id on its exclusion list.
WITH fields AS (
    SELECT site_id, unnest(string_split(regexp_replace(exclude_pages, '[^0-9,]', '', 'g'), ',')) AS field
    FROM sites)
SELECT DISTINCT site_id, try_cast(field AS BIGINT) AS post_id
FROM fields
WHERE post_id IS NOT NULL
