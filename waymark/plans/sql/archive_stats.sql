WITH periods AS (
    SELECT site_id, published_on, modified_on, unnest(['year', 'month', 'day']) AS grain
    FROM visible_posts
    WHERE published_on IS NOT NULL)
SELECT site_id, 'archive_' || grain AS section, date_trunc(grain, published_on)::DATE AS period_start,
       count(*) AS num_posts, min(published_on) AS first_published, max(modified_on) AS lastmod
FROM periods
GROUP BY ALL
