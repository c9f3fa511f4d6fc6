SELECT site_id, url_no, section, entity_key, page_no, loc FROM numbered_entries
