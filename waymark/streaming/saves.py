"""Streaming jobs that process content save events.

These jobs keep no state on the executors. A `Ledger` deduplicates saves, no matter how late a
duplicate arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.defaults import REBUILD_DELAY_SECONDS
from waymark.functions.predicates import IS_CHANGE, IS_VISIBLE
from waymark.functions.times import utc_hour
from waymark.operators.visibility import ITEM_KEY
from waymark.sources.export import stream_table
from waymark.storage.ledger import Ledger
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table
from waymark.streaming.runner import TriggerConfig, maintain_table

_SAVE_COLUMNS = ["event_id", *ITEM_KEY, "ts", "post_status"]
_ITEM_STATE_SCHEMA = {
    "site_id": "long",
    "post_id": "long",
    "event_id": "long",
    "saved_at": "timestamp",
    "post_status": "string",
    "is_visible": "boolean",
    "n_saves": "long",
    "batch_id": "long",
}
_HOUR_KEY_SCHEMA = {"site_id": "long", "hour_start": "timestamp"}
_COUNTS_SCHEMA = _HOUR_KEY_SCHEMA | {
    "n_saves": "long",
    "n_changes": "long",
    "n_late": "long",
}


def stream_content_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each save that invalidates a sitemap to `output/content_changes`, exactly once.

    The output is a plain Parquet folder, so other streams can use it as a source.
    """
    saves = stream_table(spark, source, "save_events", trigger.files_per_batch)
    changes = saves.where(IS_CHANGE).select(_SAVE_COLUMNS)
    ledger = Ledger(
        spark,
        f"{resolve_output_folder(spark, output)}/content_changes",
        dict(changes.dtypes),
    )
    maintain_table(ledger, changes, ledger.admit, trigger)
    return ledger.read().drop("batch_id")


def stream_item_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each item's latest state in `output/item_state`; older saves never overwrite it."""
    output = resolve_output_folder(spark, output)
    saves = stream_table(spark, source, "save_events", trigger.files_per_batch)
    saves = saves.where("NOT is_revision").selectExpr(
        *_SAVE_COLUMNS, f"{IS_VISIBLE} AS is_visible"
    )
    ledger = Ledger(spark, f"{output}/item_saves", dict(saves.dtypes))
    table = Table(spark, f"{output}/item_state", ITEM_KEY)
    state_expr = "struct(saved_at, event_id, post_status, is_visible)"

    def merge_item_state(batch_df: DataFrame) -> None:
        summary_expr = f"struct(max({state_expr}) AS state, count(*) AS n, max(batch_id) AS id) AS new"
        new_saves = ledger.admit(batch_df).withColumnRenamed("ts", "saved_at")
        updates = materialize(
            new_saves.groupBy(ITEM_KEY).agg(expr(summary_expr)), "items"
        )
        stored_state = table.read(if_absent=_ITEM_STATE_SCHEMA).join(
            updates, ITEM_KEY, "left_semi"
        )
        # Each item stores the last batch ID applied to it, so a replayed batch is not counted twice.
        merged = (
            updates.join(stored_state, ITEM_KEY, "left")
            .where("batch_id IS NULL OR batch_id < new.id")
            .withColumn("latest", expr(f"greatest(new.state, {state_expr})"))
            .selectExpr(
                *ITEM_KEY,
                "latest.*",
                "new.n + nvl(n_saves, 0) n_saves",
                "new.id batch_id",
            )
        )
        table.upsert(merged.select(*_ITEM_STATE_SCHEMA))

    maintain_table(table, saves, merge_item_state, trigger)
    return table.read(if_absent=_ITEM_STATE_SCHEMA).drop("batch_id")


def stream_change_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    late_after_seconds: int = REBUILD_DELAY_SECONDS,
) -> DataFrame:
    """Count each site's saves, changes and late arrivals per UTC hour in `output/change_counts`."""
    output = resolve_output_folder(spark, output)
    is_late = (
        f"unix_micros(received_at) - unix_micros(ts) > {late_after_seconds * 1_000_000}"
    )
    saves = stream_table(
        spark, source, "save_events", trigger.files_per_batch
    ).selectExpr(
        "event_id",
        "site_id",
        "ts",
        f"{IS_CHANGE} AS is_change",
        f"{is_late} AS is_late",
    )
    ledger = Ledger(spark, f"{output}/counted_saves", dict(saves.dtypes))
    table = Table(spark, f"{output}/change_counts", list(_HOUR_KEY_SCHEMA))
    hour_key = ["site_id", utc_hour("ts").alias("hour_start")]

    def recompute_counts(batch_df: DataFrame) -> None:
        affected_hours = ledger.admit(batch_df).select(hour_key).distinct()
        counts = (
            ledger.around(batch_df)
            .groupBy(hour_key)
            .agg(
                expr("count(*) AS n_saves"),
                expr("count_if(is_change) AS n_changes"),
                expr("count_if(is_late) AS n_late"),
            )
        )
        table.upsert(counts.join(affected_hours, table.key, "left_semi"))

    maintain_table(table, saves, recompute_counts, trigger)
    return table.read(if_absent=_COUNTS_SCHEMA)
