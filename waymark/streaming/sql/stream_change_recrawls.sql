WITH changed AS (
    SELECT event_id, site_id, loc, ts, regexp_replace(loc, '^https?://[^/]*', '') AS uri,
           nullif(translate(regexp_extract(loc, '^https?://([^/]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host
    FROM content_changes
    JOIN item_permalinks USING (site_id, post_id))
SELECT event_id, site_id, loc, c.ts, request_id, r.ts AS crawled_at
FROM changed c
LEFT JOIN distinct_requests r ON r.host = c.host AND r.uri = c.uri AND r.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.ts, request_id) = 1
