SELECT DISTINCT event_id, site_id, post_id, ts, post_status
FROM save_events
WHERE NOT is_revision AND can_edit AND post_status IN ('publish', 'trash') AND post_password = ''
