SELECT * FROM content_changes
