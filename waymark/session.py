"""Spark session setup with the recommended configuration, and helpers for running jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from waymark.storage.site_index import SITE_FILTER_PUSHDOWN_CONF

MAX_PARALLEL_JOBS = 4

# Split skewed join partitions even if that introduces an extra shuffle downstream.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
RECOMMENDED_CONF = {
    **SKEW_JOIN_CONF,
    **SITE_FILTER_PUSHDOWN_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Each bucket is written as a single sorted file, so sort-merge joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # The legacy INT96 encoding has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build generates more classes than the default cache holds; streaming jobs repeat builds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("waymark").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def conf_unless_set(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the `conf` entries that are not already set on the session."""
    missing_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
