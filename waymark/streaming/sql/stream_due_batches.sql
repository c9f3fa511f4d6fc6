-- The rebuild batches of a log that lies wholly in the past, timed in whole seconds.
WITH RECURSIVE tallies AS (
    SELECT site_id, date_trunc('second', ts) AS ts, count(*) AS n FROM content_changes GROUP BY ALL),
steps AS (
    SELECT a.site_id, a.ts, a.due_at, b.ts AS next_ts
    FROM (SELECT *, ts + INTERVAL 600 SECOND AS due_at FROM tallies) a
    ASOF LEFT JOIN tallies b ON a.site_id = b.site_id AND a.due_at <= b.ts),
openers AS (
    SELECT * FROM steps QUALIFY ts = min(ts) OVER (PARTITION BY site_id)
    UNION ALL
    SELECT s.* FROM openers o JOIN steps s ON s.site_id = o.site_id AND s.ts = o.next_ts)
SELECT o.site_id, o.ts AS opened_at, due_at, sum(n)::BIGINT AS n_changes
FROM tallies t
ASOF JOIN openers o ON t.site_id = o.site_id AND t.ts >= o.ts
GROUP BY ALL
