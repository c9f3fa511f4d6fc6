"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from waymark.session import conf_unless_set
from waymark.storage.ledger import Ledger
from waymark.storage.scratch import materialize, scratch_scope
from waymark.storage.tables import Table

BatchHandler = Callable[[DataFrame], object]

# State without a watermark outgrows the heap, so use RocksDB to keep it on executor disks.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. With
    `every_seconds` it keeps running and polls for new files at that interval. `files_per_batch`
    limits the number of files read from each table per micro-batch.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger: TriggerConfig,
    tick: Callable[[], object] = lambda: None,
) -> None:
    """Run a query until it has caught up or, with `trigger.every_seconds`, until it is stopped.

    `tick` is called at that interval, whether or not new data has arrived, and once at the end.
    """
    if trigger.every_seconds:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with conf_unless_set(spark, _STATE_STORE_CONF):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        while query.awaitTermination(trigger.every_seconds) is False:
            tick()
    finally:
        query.stop()
    tick()


def upsert_into(
    table: Table, aggregate: DataFrame, trigger: TriggerConfig
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into `table`, and return the table."""
    writer = aggregate.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    run(table.spark, writer, f"{table.path}/_checkpoint", trigger)
    return table.read(if_absent=dict(aggregate.dtypes))


def maintain_table(
    table: Table | Ledger,
    stream: DataFrame,
    handler: BatchHandler,
    trigger: TriggerConfig,
    tick: Callable[[], object] = lambda: None,
) -> None:
    """Keep `table` up to date by passing each micro-batch of `stream` to `handler`.

    The batch is materialized once and read back in the table's session, so `handler` can read it
    repeatedly and use adaptive query execution, which the stream's own session may lack. An
    interrupted batch is replayed after a restart with the same value in its `batch_id` column, so
    `handler` must be idempotent. `tick` behaves as in `run` and never overlaps with `handler`.
    """
    lock = Lock()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lock, scratch_scope():
            with_batch_id = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
            handler(materialize(with_batch_id, "batch", table.spark))

    def tick_with_lock() -> None:
        with lock, scratch_scope():
            tick()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run(table.spark, writer, f"{table.path}/_checkpoint", trigger, tick_with_lock)
