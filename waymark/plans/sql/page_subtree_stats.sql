SELECT site_id, met_id AS post_id, count(*) AS n_pages, count(*) FILTER (visible) AS n_visible,
       max(steps) AS height, max(modified_on) FILTER (visible) AS lastmod
FROM page_walks
JOIN all_items USING (site_id, post_id)
GROUP BY site_id, met_id
