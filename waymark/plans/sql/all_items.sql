-- Every row of posts that is not a revision.
SELECT *,
       coalesce(post_status = 'publish' AND post_password = '', false) AS visible,
       post_date::DATE AS published_on,
       post_modified::DATE AS modified_on
FROM posts
WHERE post_type <> 'revision'
