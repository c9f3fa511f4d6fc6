WITH bodies AS (
    SELECT site_id, ceil(url_no / 50000)::INT AS shard, count(*) AS n_urls,
           string_agg(element, '' ORDER BY url_no) AS body
    FROM rendered_entries
    GROUP BY 1, 2)
SELECT site_id, coalesce(shard, 1) AS shard, coalesce(n_urls, 0) AS n_urls,
       concat_ws(chr(10),
           '<?xml version="1.0" encoding="UTF-8"?>',
           '<!-- ' || if(debug, 'Debug', 'Generator') || ': builder -->',
           if(mobile_sitemap, NULL, '<?xml-stylesheet type="text/xsl" href="/sitemap.xsl" ?>'),
           '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'
               || if(mobile_sitemap, ' xmlns:mobile="http://www.google.com/schemas/sitemap-mobile/1.0">', '>'),
           concat(body, '</urlset>')) AS document
FROM effective_settings
LEFT JOIN bodies USING (site_id)
