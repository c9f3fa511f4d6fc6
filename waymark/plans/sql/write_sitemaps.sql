SELECT * FROM publish_sitemaps
