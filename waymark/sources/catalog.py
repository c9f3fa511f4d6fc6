"""Content tables stored in a Spark catalog database, bucketed for the build's joins.

Tables are bucketed and sorted by their join keys, so they are shuffled once at load time instead of
in every build. Bucket keys pair `site_id` with a second column, which spreads a skewed site across
all buckets.
"""

import re
import uuid
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from waymark.session import run_concurrently

# Prefix that marks a job's `source` as a catalog database rather than a folder.
CATALOG_SOURCE = "catalog:"

BUCKET_KEYS = {
    "sites": ("site_id",),
    "posts": ("site_id", "post_id"),
    "postmeta": ("site_id", "post_id"),
    "term_relationships": ("site_id", "object_id"),
    "terms": ("site_id", "term_id"),
    "term_taxonomy": ("site_id", "term_id"),
    "site_users": ("site_id", "user_id"),
    "extra_entries": ("site_id", "loc"),
}


class Catalog:
    """A versioned database in which each load creates tables named `TABLE_VERSION`.

    The `current_edition` view points to the version to read and is replaced only after a load
    completes. If the view does not exist, tables are read by their unsuffixed names.
    """

    def __init__(self, spark: SparkSession, database: str):
        if not re.fullmatch(r"\w+([.]\w+)?", database, re.ASCII):
            raise ValueError(f"not the name of a database: {database!r}")
        self._spark = spark
        self._database = database

    def read(self, table: str) -> DataFrame:
        """Read a table, pinned to the version that was current at this instance's first read."""
        return self._spark.table(f"{self._database}.{table}{self._suffix}")

    def load(
        self, tables: Mapping[str, DataFrame], folder: str, n_buckets: int
    ) -> None:
        """Write the tables to `folder` as a new version, leaving earlier versions unchanged."""
        version = uuid.uuid4().hex

        def write_table(table: str) -> None:
            keys = BUCKET_KEYS[table]
            # Use one task per bucket so that each bucket is a single sorted file.
            writer = tables[table].repartition(n_buckets, *keys).write
            writer.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
                f"{self._database}.{table}_{version}",
                "parquet",
                path=f"{folder}/{version}/{table}",
            )

        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {{folder}}"
        )
        self._spark.sql(create_sql, folder=folder)
        run_concurrently(self._spark, [partial(write_table, table) for table in tables])
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._pointer} AS SELECT '{version}' AS edition"
        )

    @property
    def _pointer(self) -> str:
        return f"{self._database}.current_edition"

    @cached_property
    def _suffix(self) -> str:
        if not self._spark.catalog.tableExists(self._pointer):
            return ""
        return f"_{self._spark.table(self._pointer).first().edition}"
