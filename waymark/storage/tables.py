"""Versioned Parquet tables with atomic writes.

Plain Parquet supports neither atomic overwrites nor upserts, so every write goes to a new numbered
folder, which is committed only once Spark has written its `_SUCCESS` marker:

    entries/00000001-full     full snapshot
    entries/00000002-delta    upserted rows for some keys; cost is proportional to those rows
    entries/00000027-merged   all deltas since the full snapshot, compacted into one

Nothing is overwritten or deleted. `Table.superseded` lists the folders that a retention policy can
delete. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from waymark.operators.joins import fits_broadcast, join_lookup, union_all
from waymark.session import run_concurrently
from waymark.storage import folders

MAX_DELTAS = 24
# Compaction rewrites the table only once its deltas reach this fraction of the full snapshot's size.
REWRITE_THRESHOLD = 0.25
MAX_BROADCAST_KEYS = 10_000
_VERSION_NAME_PATTERN = re.compile(r"[0-9]{8}-(full|delta|merged)")


class Table:
    """A versioned table at `path`. `key` is the upsert key; it need not be unique but can't be null."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.live_versions())

    def read(self, if_absent: Mapping[str, str] | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If the table does not exist and `if_absent` maps column names to types, return an empty
        DataFrame with that schema.
        """
        versions = [f"{self.path}/{name}" for name in self.live_versions()]
        if not versions:
            if if_absent is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in if_absent.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)
        snapshot = self.spark.read.parquet(versions[0])
        if len(versions) == 1:
            return snapshot
        deltas = self.spark.read.parquet(*versions[1:])

        def read_upserted_rows(*paths: str) -> DataFrame:
            df = self.spark.read.schema(deltas.schema).parquet(*paths)
            return df.where("NOT _cleared").drop("_cleared")

        older_rows = snapshot.withColumn("_version", lit(0))
        if earlier_deltas := versions[1:-1]:
            older_rows = union_all([older_rows, read_upserted_rows(*earlier_deltas)])
        # Rows in the latest delta cannot be superseded, so they skip the join.
        retained_rows = _drop_superseded_rows(older_rows, deltas).select(
            older_rows.columns
        )
        return union_all([retained_rows, read_upserted_rows(versions[-1])]).drop(
            "_version"
        )

    def replace(self, df: DataFrame, **options) -> DataFrame:
        """Replace the table with `df` and return the written rows. `options` are writer options."""
        return self._write(df, f"{self._next_number():08d}-full", **options)

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> DataFrame:
        """Atomically delete the existing rows for every key in `df` or `clear`, and insert `df`.

        Returns the written rows of `df`. Accumulated deltas are compacted into one or, if they are
        large, into a new full snapshot.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key for upserts")
        n_versions = len(self.live_versions())
        if not n_versions:
            return self.replace(df)
        delta = df.selectExpr("*", "false AS _cleared")
        if clear is not None:
            tombstones = clear.selectExpr(*self.key, "true AS _cleared")
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        version_number = self._next_number()
        version_column = lit(version_number).alias(
            "_version", metadata={"key": self.key}
        )
        written = self._write(
            delta.select("*", version_column), f"{version_number:08d}-delta"
        )
        if n_versions >= MAX_DELTAS:
            self._fold()
        return written.where("NOT _cleared").drop("_cleared", "_version")

    def clear(self, keys: DataFrame) -> None:
        """Delete the rows for every key in `keys`."""
        if self.exists() and not keys.isEmpty():
            self.upsert(self.read().limit(0), clear=keys)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, which new readers will not open."""
        live = self.live_versions()
        older = (name for name in self._versions() if live and name < live[-1])
        return [f"{self.path}/{name}" for name in older if name not in live]

    def live_versions(self) -> list[str]:
        """Return the latest committed snapshot and later committed versions not yet compacted away."""
        live = []
        for name in reversed(self._versions()):
            is_compacted = (
                live and live[-1].endswith("merged") and not name.endswith("full")
            )
            if not is_compacted and folders.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                live.append(name)
                if name.endswith("full"):
                    return live[::-1]
        return []

    def _fold(self) -> None:
        snapshot_path, *delta_paths = (
            f"{self.path}/{name}" for name in self.live_versions()
        )
        delta_bytes = sum(
            folders.size(self.spark, delta_path) for delta_path in delta_paths
        )
        if delta_bytes >= REWRITE_THRESHOLD * folders.size(self.spark, snapshot_path):
            self.replace(self.read())
        else:
            deltas = self.spark.read.parquet(*delta_paths)
            self._write(
                _drop_superseded_rows(deltas, deltas),
                f"{self._next_number():08d}-merged",
            )

    def _versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_NAME_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self.path),
            )
        )

    def _next_number(self) -> int:
        return (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )

    def _write(self, df: DataFrame, version: str, **options) -> DataFrame:
        path = f"{self.path}/{version}"
        writer = df.write.options(**options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)


class TableSet:
    """A group of tables in one folder that are committed together atomically.

    A commit is a folder `_commits/NUMBER` that references one version of each table. It becomes
    visible once its `_SUCCESS` marker exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = f"{folder}/_commits"

    def read(self, name: str, schema: str) -> DataFrame | None:
        """Read a table as of the latest commit, or its current state if there is no commit log."""
        if not folders.exists(self.spark, self._commits):
            return self._table(name).read() if self._table(name).exists() else None
        path = self.committed(name)
        return path and self.spark.read.schema(schema).parquet(path)

    def committed(self, name: str) -> str | None:
        """Return the path of a table's latest committed version, or None if there is none."""
        for commit_number in reversed(
            folders.list_child_names(self.spark, self._commits)
        ):
            if folders.exists(self.spark, f"{self._commits}/{commit_number}/_SUCCESS"):
                for version in folders.list_child_names(
                    self.spark, f"{self._commits}/{commit_number}/{name}"
                ):
                    return f"{self.folder}/{name}/{version}"
        return None

    def replace(
        self, tables: Mapping[str, DataFrame], **options
    ) -> dict[str, DataFrame]:
        """Write all tables, commit them atomically, and return the written DataFrames by name."""
        folders.ensure_folder(self.spark, self._commits)
        writes = (
            partial(self._table(name).replace, tables[name], **options)
            for name in tables
        )
        written = run_concurrently(self.spark, writes)
        commit_number = (
            max(
                map(int, folders.list_child_names(self.spark, self._commits)), default=0
            )
            + 1
        )
        commit_path = f"{self._commits}/{commit_number:08d}"
        for name in tables:
            folders.ensure_folder(
                self.spark,
                f"{commit_path}/{name}/{self._table(name).live_versions()[0]}",
            )
        folders.ensure_folder(self.spark, f"{commit_path}/_SUCCESS")
        return dict(zip(tables, written))

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")


def _drop_superseded_rows(df: DataFrame, deltas: DataFrame) -> DataFrame:
    """Drop rows whose key appears in a delta newer than their own `_version`."""
    key = deltas.schema["_version"].metadata["key"]
    latest_versions = deltas.groupBy(key).agg(expr("max(_version) AS _newest"))
    # Large deltas may have few distinct keys, which the optimizer cannot know. Broadcast the keys
    # in that case to avoid shuffling the table.
    if (
        not fits_broadcast(latest_versions)
        and latest_versions.count() <= MAX_BROADCAST_KEYS
    ):
        joined = df.join(broadcast(latest_versions), key, "left")
    else:
        joined = join_lookup(df, latest_versions, key, spread_by=df.columns, how="left")
    return joined.where("_newest IS NULL OR _version = _newest").drop("_newest")
