WITH RECURSIVE ends AS (
    SELECT site_id, 'post ' || post_id AS post, taxonomy || ' ' || term_id AS listing FROM term_posts),
links AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, node) AS n_links
    FROM (SELECT site_id, post AS node, listing AS neighbour FROM ends
          UNION ALL SELECT site_id, listing, post FROM ends)),
scores AS (
    SELECT DISTINCT 0 AS step, site_id, node, n_links, 1::DOUBLE AS score FROM links
    UNION ALL
    SELECT step + 1, site_id, neighbour, count(*), 0.15 + 0.85 * sum(score / links.n_links)
    FROM scores JOIN links USING (site_id, node)
    WHERE step < 10
    GROUP BY step, site_id, neighbour),
final AS (
    SELECT p.site_id, post_id, coalesce(n_links, 0) AS n_links, coalesce(score, 0.15) AS score
    FROM visible_posts p
    LEFT JOIN scores s ON s.site_id = p.site_id AND node = 'post ' || post_id AND step = 10)
SELECT *, score / max(score) OVER (PARTITION BY site_id) AS weight FROM final
