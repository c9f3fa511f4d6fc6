SELECT site_id, post_id, revision_days, max(revised_on) AS last_revised_on, interval_days, changefreq
FROM revision_cadence
JOIN recent_revisions USING (site_id, post_id)
WHERE revision_days > 0
GROUP BY ALL
