-- Each distinct listed URL with each request that hits it.
WITH urls AS (
    SELECT DISTINCT loc, regexp_replace(loc, '^https?://[^/]*', '') AS uri,
           translate(regexp_extract(loc, '^https?://([^/]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM build_sitemap)
SELECT * FROM urls JOIN distinct_requests USING (host, uri) WHERE host <> ''
