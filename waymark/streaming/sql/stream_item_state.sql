SELECT site_id, post_id, event_id, ts AS saved_at, post_status,
       coalesce(post_status = 'publish' AND post_password = '', false) AS is_visible,
       count(*) OVER (PARTITION BY site_id, post_id) AS n_saves
FROM (SELECT DISTINCT * FROM save_events WHERE NOT is_revision)
QUALIFY row_number() OVER (PARTITION BY site_id, post_id ORDER BY ts DESC, event_id DESC) = 1
