"""Structured Streaming jobs that keep tables and published sitemaps up to date.

Each job reads tables in `source` as file streams, writes its tables and checkpoint to `output`, and
returns its main table. Restarting a job with the same `output` resumes from the checkpoint.

Save events can arrive days late and more than once, and none may be dropped, so no job sets a
watermark on them. Results are independent of arrival order and micro-batch boundaries, except in
`stream_due_batches`, which never retracts output it has already emitted.

Lookup tables are snapshotted when a job starts, except in `refresh_on_save`, which reloads them for
every micro-batch.
"""
