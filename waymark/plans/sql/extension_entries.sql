-- What the two bundled feed hooks add: a feed for each open site, and one for each listed post.
SELECT site_id, 'site_feed' AS extension,
       base || if(permalink_structure = '', '/?feed=rss', '/feed/') AS loc,
       NULL::DATE AS lastmod, 'hourly' AS changefreq, 0.1::DOUBLE AS priority
FROM effective_settings
WHERE is_open
UNION ALL
SELECT site_id, 'comment_feed',
       if(contains(loc, '?'), loc || '&feed=rss', rtrim(loc, '/') || '/feed/'), lastmod, NULL, 0.1
FROM post_entries
