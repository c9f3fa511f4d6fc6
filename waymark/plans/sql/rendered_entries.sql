-- Every numbered entry as XML, in the format of its site.
WITH texts AS (
    SELECT *,
           loc.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;') AS loc_text,
           changefreq.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
               AS changefreq_text,
           rtrim(rtrim(priority::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.') AS priority_text
    FROM numbered_entries
    JOIN effective_settings USING (site_id))
SELECT *,
       concat_ws(chr(10), '<url>', '<loc>' || loc_text || '</loc>',
                 if(mobile_sitemap, concat('<lastmod>', lastmod, '</lastmod>'), '<lastmod>' || lastmod || '</lastmod>'),
                 if(mobile_sitemap, '<mobile:mobile/>', '<changefreq>' || changefreq_text || '</changefreq>'),
                 if(mobile_sitemap, NULL, '<priority>' || priority_text || '</priority>'),
                 '</url>', '') AS element
FROM texts
