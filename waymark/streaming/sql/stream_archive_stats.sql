SELECT * FROM archive_stats
