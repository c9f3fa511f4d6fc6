SELECT site_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n_saves,
       count(*) FILTER (event_id IN (SELECT event_id FROM content_changes)) AS n_changes,
       count(*) FILTER (received_at > ts + INTERVAL 600 SECOND) AS n_late
FROM (SELECT DISTINCT * FROM save_events)
GROUP BY 1, 2
