SELECT * FROM build_sitemap
