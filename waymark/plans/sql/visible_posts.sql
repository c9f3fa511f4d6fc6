SELECT * FROM all_items WHERE visible AND post_type = 'post'
