SELECT loc, count(*) AS n_entries, count(DISTINCT site_id) AS n_sites, min(site_id) AS first_site_id,
       string_agg(DISTINCT section, ',' ORDER BY section) AS sections,
       count(DISTINCT (lastmod, changefreq, priority)) > 1 AS conflicting
FROM build_sitemap
GROUP BY loc
HAVING count(*) > 1
