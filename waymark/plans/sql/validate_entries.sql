WITH checked AS (
    SELECT site_id, loc,
           unnest([if(host IS NULL OR NOT starts_with(loc, base || '/'), 'outside_home', NULL),
                   if(length(loc) >= 2048, 'too_long', NULL),
                   if(regexp_matches(loc, '[^\x21-\x7e]'), 'unencoded', NULL),
                   if(lastmod > DATE '2024-06-30', 'future_lastmod', NULL),
                   if(changefreq NOT IN ('always', 'hourly', 'daily', 'weekly', 'monthly', 'yearly', 'never'),
                      'bad_changefreq', NULL),
                   if(priority < 0 OR priority > 1, 'bad_priority', NULL)]) AS problem
    FROM build_sitemap
    JOIN effective_settings USING (site_id))
SELECT *, count(*) AS n_entries FROM checked WHERE problem IS NOT NULL GROUP BY ALL
