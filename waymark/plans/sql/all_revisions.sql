-- Every revision, under the id of its item.
SELECT site_id, post_parent AS post_id, posts.post_id AS revision_id,
       post_date AS revised_at, post_date::DATE AS revised_on
FROM posts
WHERE post_type = 'revision'
