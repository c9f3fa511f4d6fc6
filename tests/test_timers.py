"""Tests for stateful rebuild timers and the ledger that keeps other streams stateless."""

from pathlib import Path

import pytest

from tests.support import append_parquet_file, assert_same_rows, at, save, write_export
from waymark.streaming.timers import stream_due_batches

SECONDS_PER_DAY = 86_400


def test_emits_each_batch_exactly_once_when_due(spark, tmp_path, output):
    initial_events = [
        save(1, 1, 0),
        save(2, 1, 599.5),
        save(3, 1, 600),
        save(4, 0, 100),
    ]
    source = write_export(tmp_path / "source", save_events=initial_events)

    def run_at(seconds):
        return stream_due_batches(spark, source, output, now=at(seconds))

    def make_batch(site_id, start, n_changes):
        return site_id, at(start), at(start + 600), n_changes

    expected = [make_batch(1, 0, 2)]
    assert_same_rows(run_at(600), expected)

    # Corrupt the processed events so pending timers can only be recovered from the state store.
    Path(source, "save_events.parquet/part-000.parquet").write_bytes(b"made-up damage")
    append_parquet_file(
        source,
        "save_events",
        [
            initial_events[0],
            save(5, 1, 10),
            save(6, 2, -SECONDS_PER_DAY),
            save(7, 1, 1200),
        ],
    )
    expected.append(make_batch(0, 100, 1))
    assert_same_rows(run_at(1199), expected)

    expected += make_batch(1, 600, 2), make_batch(1, 1200, 1), make_batch(2, 600, 1)
    assert_same_rows(run_at(1800), expected)
    assert (
        spark.read.format("statestore")
        .load(f"{output}/due_batches/_checkpoint")
        .isEmpty()
    )
