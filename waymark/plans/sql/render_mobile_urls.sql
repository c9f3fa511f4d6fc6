SELECT site_id, section, entity_key, page_no, element FROM rendered_entries WHERE mobile_sitemap
