"""Partition streaming lookup tables by site bucket, so a small batch reads only a few partitions.

The partition column is named `site_mod_N`, so readers can infer the bucket count from its name.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, collect_set, pmod

SITE_BUCKETS = 32
_BUCKET_COLUMN_PATTERN = re.compile("site_mod_([0-9]+)")


def partition_by_site_bucket(
    df: DataFrame, *sort_columns: str, n_buckets: int = SITE_BUCKETS
) -> DataFrame:
    """Add the bucket column, then rebalance and sort for writing. Skewed buckets span many tasks."""
    bucket_column = f"site_mod_{n_buckets}"
    rebalanced = df.withColumn(bucket_column, pmod("site_id", n_buckets)).hint(
        "rebalance", bucket_column
    )
    return rebalanced.sortWithinPartitions(bucket_column, *sort_columns, "site_id")


def bucket_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions by the bucket column, if there is one."""
    return df.write.partitionBy(*filter(_BUCKET_COLUMN_PATTERN.fullmatch, df.columns))


def prune_site_buckets(df: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Prune buckets that contain none of `sites`, and drop the bucket column.

    Rows of other sites in the remaining buckets are not filtered out.
    """
    for bucket_match in filter(None, map(_BUCKET_COLUMN_PATTERN.fullmatch, df.columns)):
        if sites is not None:
            bucket_ids = sites.agg(
                collect_set(pmod("site_id", int(bucket_match[1])))
            ).first()[0]
            df = df.where(col(bucket_match[0]).isin(bucket_ids))
        df = df.drop(bucket_match[0])
    return df
