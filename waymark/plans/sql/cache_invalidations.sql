SELECT site_id, ts FROM content_changes
UNION ALL
SELECT site_id, ts FROM accepted_saves
