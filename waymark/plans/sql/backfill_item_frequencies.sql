SELECT as_of, site_id, changefreq, count(*) AS n_items FROM month_end_labels GROUP BY ALL
