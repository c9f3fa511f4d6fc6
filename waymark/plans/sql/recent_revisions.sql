SELECT i.site_id, i.post_id, revision_id, revised_on
FROM all_items i
LEFT JOIN all_revisions r
  ON r.site_id = i.site_id AND r.post_id = i.post_id
 AND revised_on > DATE '2023-06-30' AND revised_on > published_on + 2
WHERE visible
