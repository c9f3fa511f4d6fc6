WITH RECURSIVE categories AS (SELECT * FROM term_taxonomy WHERE taxonomy = 'category'),
families AS (
    SELECT site_id, term_id, term_id AS member FROM categories
    UNION
    SELECT f.site_id, f.term_id, c.term_id
    FROM families f JOIN categories c ON c.site_id = f.site_id AND c.parent_term_id = member AND member <> 0)
SELECT f.site_id, f.term_id, count(DISTINCT member) AS n_categories, count(DISTINCT post_id) AS num_posts,
       max(published_on) AS lastmod,
       if(num_posts = 0, 0, (DATE '2024-06-30' - min(published_on)) / num_posts) AS interval_days
FROM families f
LEFT JOIN term_posts p ON p.site_id = f.site_id AND p.term_id = member AND taxonomy = 'category'
GROUP BY f.site_id, f.term_id
