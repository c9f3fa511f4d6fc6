"""Streaming jobs produce the same table regardless of event order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.stored_by_hand import snapshots
from tests.support import (
    append_parquet_file,
    at,
    read_export,
    save,
    write_export,
)
from waymark.jobs import JOBS
from waymark.storage.tables import Table
from waymark.streaming.runner import TriggerConfig


class IncrementalSource:
    """A copy of an export whose streamed rows are appended in three randomly ordered batches."""

    def __init__(self, export, folder, streamed_tables, is_streamed=lambda row: True):
        tables = read_export(export)
        self.waiting = {
            name: list(filter(is_streamed, tables[name])) for name in streamed_tables
        }
        for name, rows in self.waiting.items():
            random.Random(name).shuffle(rows)
            tables[name] = [row for row in tables[name] if not is_streamed(row)]
        self.source = str(folder)
        for name, rows in tables.items():
            if rows:
                append_parquet_file(folder, name, rows)

    def deliver(self, batch_index: int) -> None:
        for name, rows in self.waiting.items():
            append_parquet_file(self.source, name, rows[batch_index::3])


def run_with_crash_recovery(spark, monkeypatch, job, feed, output, failing_table):
    """Run `job` on three batches, crashing on the second before its upsert to `failing_table`."""
    feed.deliver(0)
    job(spark, feed.source, output=output)

    def crashing_upsert(table, *args, **kwargs):
        if table.path.endswith(failing_table):
            raise RuntimeError("lost the machine")
        return original_upsert(table, *args, **kwargs)

    original_upsert = Table.upsert
    feed.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(Table, "upsert", crashing_upsert)
        job(spark, feed.source, output=output)

    feed.deliver(2)
    return job(spark, feed.source, output=output, pace=TriggerConfig(files_per_batch=1))


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    source = write_export(tmp_path / "source", save_events=[save(1, 1, 0)])
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            JOBS["stream_change_counts"],
            spark,
            source,
            output,
            TriggerConfig(every_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(source, "save_events", [save(1, 1, 0), save(2, 1, 5)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert [row.n_saves for row in future.result().collect()] == [2]
