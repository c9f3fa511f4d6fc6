"""Lookup joins that handle skewed join keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Callable[[], HotKeys] | None = None,
    split_equal_rows: bool = False,
) -> DataFrame:
    """Join `rows` to a much smaller `lookup`, salting hot keys to avoid skew.

    A lookup within the session's broadcast threshold is joined directly, and Spark broadcasts it.
    Otherwise, the lookup rows of each hot key are replicated in proportion to its row count, and
    `rows` is salted with a hash of the `spread_by` columns. Detecting hot keys takes a pass over
    `rows`; if that is expensive, `hot` can return the `hot_keys` of a similarly distributed
    DataFrame. Salting also prevents downstream steps from inheriting the skewed partitioning.

    With `split_equal_rows`, the salt is offset by the partition ID, which spreads even duplicate
    rows. Unlike a random number or row position, this salt stays the same when a retried task
    reads its rows in a different order.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be the preserved side of a join: {how}")
    if fits_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    salt_counts = hot() if hot else hot_keys(rows, keys)
    map_args = ", ".join(f"{key}L, {n_salts}" for key, n_salts in salt_counts.items())
    salts_by_key = expr(f"CAST(map({map_args}) AS MAP<BIGINT, INT>)")
    n_salts = coalesce(try_element_at(salts_by_key, _key_hash(keys)), lit(1))
    salt = pmod(F.hash(*spread_by), n_salts)
    if split_equal_rows:
        salt = (salt + spark_partition_id()) % n_salts
    salted = rows.withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_sites(
    rows: DataFrame,
    site_lookup: DataFrame,
    *spread_by: str,
    how: str = "inner",
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Call `join_lookup` on `site_id`, for the common case of a lookup with one row per site."""
    return join_lookup(rows, site_lookup, ["site_id"], spread_by, how, hot)


def hot_keys(rows: DataFrame, keys: Sequence[str], weight: str = "1") -> HotKeys:
    """Return salt counts for the keys with more rows than an average shuffle partition.

    Each salt bucket holds about a quarter of a partition. There are always fewer hot keys than
    partitions. `weight` is a SQL expression for the number of rows each input row represents.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.rollup(_key_hash(keys).alias("key")).agg(
        expr(f"sum({weight}) AS size")
    )
    top_sizes = dict(sizes.orderBy(desc("size"), "key").take(n_partitions + 1))
    avg_size = (top_sizes.pop(None, 0) or 0) / n_partitions
    return {
        key: round(4 * size / avg_size)
        for key, size in top_sizes.items()
        if size > avg_size
    }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both join sides match even if their column types differ."""
    return xxhash64(*(col(key).cast("string") for key in keys))
