-- Every request once, with its host lower-cased.
SELECT DISTINCT request_id, ts, uri, http_status,
       translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
FROM crawl_requests
