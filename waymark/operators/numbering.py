"""Skew-resistant row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from waymark.storage.scratch import materialize


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `_row` id and materialize, since range partitioning scans its input twice.

    `_row` is a tiebreaker that lets rows with equal sort keys be split across partitions.
    """
    return materialize(df.withColumn("_row", monotonically_increasing_id()), "unsorted")


def range_partition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Sort rows into evenly sized range partitions, so that a large group spans many of them.

    Adds the partition id `_range`, and `_at`, which increases by one per row within a partition.
    `drop` lists columns that are needed only for sorting. `df` may be a selection from the result
    of `materialize_with_row_id`.
    """
    unsorted = df if "_row" in df.columns else materialize_with_row_id(df)
    # Materialize again so that per-partition aggregates and the rows see the same range boundaries.
    return materialize(
        unsorted.repartitionByRange(*keys, *order_by, "_row")
        .sortWithinPartitions(*keys, *order_by)
        .drop(*drop, "_row")
        .withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        ),
        "sorted",
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group by `order_by`, and `group_size`.

    A window function would sort an entire group in one task. This uses `range_partition_and_sort`
    instead, and offsets each partition by the group's row count in the preceding partitions.
    """
    retained_cols = df.drop(*drop, "_row").columns
    sorted_df = range_partition_and_sort(df, keys, order_by, drop)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(expr("count(*) AS _n"), expr("max(_at) AS _last"))
        .selectExpr(
            *keys,
            "_range",
            f"sum(_n) OVER ({partition_clause} ORDER BY _range) - _last AS _offset",
            f"sum(_n) OVER ({partition_clause}) AS group_size",
        )
    )
    return sorted_df.join(offsets, [*keys, "_range"]).selectExpr(
        *retained_cols, f"_at + _offset AS {output_col}", "group_size"
    )
