"""Stateful streaming rebuild timers that fire exactly once.

The job uses two queries. The first deduplicates changes and pre-aggregates them by site and second,
which keeps the timer input small even for the busiest site. The second holds the timers. Its
watermark is driven only by clock heartbeats, so an idle site's timer still fires and no change is
ever dropped as late.
"""

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waymark.defaults import REBUILD_DELAY_SECONDS
from waymark.functions.predicates import IS_CHANGE
from waymark.operators.joins import union_all
from waymark.sources.export import stream_table
from waymark.storage import folders
from waymark.storage.ledger import Ledger
from waymark.storage.scratch import resolve_output_folder
from waymark.streaming.runner import TriggerConfig, maintain_table, run

_CHANGE_COUNTS_SCHEMA = {"site_id": "long", "ts": "timestamp", "n_changes": "long"}
_DUE_BATCH_SCHEMA = (
    "site_id long, opened_at timestamp, due_at timestamp, n_changes long"
)


def stream_due_batches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    delay_seconds: int = REBUILD_DELAY_SECONDS,
    now: datetime | None = None,
) -> DataFrame:
    """Append each rebuild batch to `output/due_batches` when its timer expires.

    Timers have one-second resolution and expire once `now` (the current time by default) reaches
    their due time. A change timestamped before the previous run's `now` is clamped to that time, so
    every change belongs to exactly one batch and a site's batches never overlap. Active timers
    survive restarts in the state store, and a site without one has no state. The table is
    append-only, and other streams can use it as a source.
    """
    output = resolve_output_folder(spark, output)
    saves = stream_table(spark, source, "save_events", trigger.files_per_batch)
    changes = saves.where(IS_CHANGE).select("event_id", "site_id", "ts")
    changes_ledger = Ledger(spark, f"{output}/timed_changes", dict(changes.dtypes))
    counts_ledger = Ledger(
        spark,
        f"{output}/timer_tallies",
        _CHANGE_COUNTS_SCHEMA,
        ["site_id", "ts", "batch_id"],
    )
    clock_path = f"{output}/timer_clock"
    due_path = folders.ensure_folder(spark, f"{output}/due_batches")

    def count_changes(batch_df: DataFrame) -> None:
        new_changes = changes_ledger.admit(batch_df).withColumn(
            "ts", timestamp_seconds(unix_seconds("ts"))
        )
        counts_ledger.admit(
            new_changes.groupBy("site_id", "ts", "batch_id").agg(
                expr("count(*) AS n_changes")
            )
        )

    def fire_timers() -> None:
        heartbeat = lit(now or datetime.now(timezone.utc)).alias("clock")
        spark.range(1, numPartitions=1).select(heartbeat).write.mode("append").parquet(
            clock_path
        )
        heartbeats = spark.readStream.schema("clock timestamp").parquet(clock_path)
        writer = due_batches(
            counts_ledger.follow(), heartbeats, delay_seconds
        ).writeStream
        run(
            spark,
            writer.format("parquet").option("path", due_path),
            f"{due_path}/_checkpoint",
            TriggerConfig(),
        )

    maintain_table(changes_ledger, changes, count_changes, trigger, tick=fire_timers)
    return spark.read.schema(_DUE_BATCH_SCHEMA).parquet(due_path)


def due_batches(
    change_counts: DataFrame, heartbeats: DataFrame, delay_seconds: int
) -> DataFrame:
    """Return a stream of rebuild batches, each emitted when its timer expires.

    `change_counts` is a stream of (`site_id`, `ts`, `n_changes`), and `heartbeats` is a stream of
    `clock` timestamps.
    """
    if delay_seconds < 1:
        raise ValueError("the rebuild delay must be at least one second")

    def update_site_timer(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        for due_pdf in _advance_timer(pdf_iter, state, delay_seconds):
            yield due_pdf.assign(site_id=key[0])

    counts_by_second = change_counts.selectExpr(
        "site_id", "unix_seconds(ts) AS second", "n_changes"
    )
    return (
        union_all([heartbeats, counts_by_second])
        .fillna(0)
        .withWatermark("clock", "0 seconds")
        .groupBy("site_id")
        .applyInPandasWithState(
            update_site_timer,
            "opened long, n_changes long, site_id long",
            "seconds array<long>, counts array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "site_id",
            "timestamp_seconds(opened) AS opened_at",
            f"timestamp_seconds(opened + {delay_seconds}) AS due_at",
            "n_changes",
        )
    )


def _advance_timer(
    pdf_iter: Iterator[pd.DataFrame], state: GroupState, delay_seconds: int
) -> Iterator[pd.DataFrame]:
    """Merge new change counts into a site's pending state and yield the batches that are due."""
    watermark = state.getCurrentWatermarkMs() // 1000
    seconds, counts = np.array(state.get if state.exists else ([], []), np.int64)
    for pdf in pdf_iter:
        pdf = pdf[pdf["n_changes"] > 0]
        new_seconds = pdf["second"].to_numpy(np.int64)
        new_seconds = np.maximum(new_seconds, watermark) if watermark else new_seconds
        seconds, inverse_indices = np.unique(
            np.append(seconds, new_seconds), return_inverse=True
        )
        weights = np.append(counts, pdf["n_changes"].to_numpy(np.int64))
        counts = np.bincount(inverse_indices, weights).astype(np.int64)

    batch_starts, pending_start = [], 0
    while (
        pending_start < len(seconds)
        and seconds[pending_start] + delay_seconds <= watermark
    ):
        batch_starts.append(pending_start)
        pending_start = np.searchsorted(seconds, seconds[pending_start] + delay_seconds)
    if pending_start < len(seconds):
        state.update(
            (seconds[pending_start:].tolist(), counts[pending_start:].tolist())
        )
        # Subtract 1 ms because a timeout only fires once the watermark is strictly past it.
        state.setTimeoutTimestamp(
            int(seconds[pending_start] + delay_seconds) * 1000 - 1
        )
    else:
        state.remove()
    if batch_starts:
        n_changes = np.add.reduceat(counts[:pending_start], batch_starts)
        yield pd.DataFrame({"opened": seconds[batch_starts], "n_changes": n_changes})
