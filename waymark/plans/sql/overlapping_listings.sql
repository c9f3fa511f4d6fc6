WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, taxonomy, term_id) AS size FROM term_posts QUALIFY size >= 3)
SELECT site_id, a.taxonomy AS taxonomy_a, a.term_id AS term_a, b.taxonomy AS taxonomy_b, b.term_id AS term_b,
       count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS overlap
FROM members a
JOIN members b USING (site_id, post_id)
WHERE (a.taxonomy, a.term_id) < (b.taxonomy, b.term_id)
GROUP BY site_id, a.taxonomy, a.term_id, b.taxonomy, b.term_id, a.size, b.size
HAVING overlap >= 0.8
