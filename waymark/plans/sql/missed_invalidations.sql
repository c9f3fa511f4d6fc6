WITH saves AS (
    SELECT DISTINCT *, coalesce(post_status = 'publish' AND post_password = '', false) AS is_public
    FROM save_events
    WHERE NOT is_revision),
withdrawn AS (
    SELECT * FROM saves
    QUALIFY NOT is_public AND lag(is_public) OVER (PARTITION BY site_id, post_id ORDER BY ts, event_id))
SELECT event_id, site_id, post_id, ts,
       (SELECT min(c.ts) FROM content_changes c WHERE c.site_id = w.site_id AND c.ts >= w.ts) AS healed_at
FROM withdrawn w
WHERE event_id NOT IN (SELECT event_id FROM content_changes)
