WITH shards AS (
    SELECT site_id, coalesce(ceil(url_no / 200), 1)::INT AS shard, count(url_no) AS n_urls,
           arg_min(loc, url_no) AS first_loc, arg_max(loc, url_no) AS last_loc, max(lastmod) AS lastmod
    FROM site_folders
    LEFT JOIN numbered_entries USING (site_id)
    WHERE status = 'published'
    GROUP BY 1, 2)
SELECT site_id, shard,
       if(count(*) OVER (PARTITION BY site_id) = 1, 'sitemap.xml', 'sitemap-' || shard || '.xml') AS file_name,
       n_urls, first_loc, last_loc, lastmod
FROM shards
