WITH extras AS (
    SELECT e.*, if(regexp_full_match(changefreq, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'),
                   try_cast(changefreq AS DOUBLE), NULL) AS days
    FROM extra_entries e
    JOIN effective_settings USING (site_id)
    WHERE is_open AND loc <> '')
SELECT site_id, loc, lastmod,
       CASE WHEN days IS NULL THEN changefreq
            WHEN days = 0 OR days > 91 THEN 'yearly'
            WHEN days > 14 THEN 'monthly'
            WHEN days > 3.5 THEN 'weekly'
            ELSE 'daily' END AS changefreq,
       if(isfinite(priority), priority, NULL) AS priority
FROM extras
