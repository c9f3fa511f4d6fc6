"""Snapshot the content tables of many sites directly from their live databases.

Spark's JDBC source reads one table from one database, with a separate transaction per partition. A
network has too many databases to plan a scan for each, and a site's tables must be mutually
consistent. The list of databases is therefore itself a DataFrame, and tasks open the connections.

Each site's snapshot is consistent as of one point in time. A small site is read in one transaction.
A large site is split into slices that are read in parallel, and each slice's rows are hashed into
buckets ("leaves"), each with a checksum. A single transaction then recomputes all checksums in the
database, and only the changed leaves are reread: in that same transaction if there are few, which
completes the snapshot, or otherwise in parallel before the next comparison. Databases that support
point-in-time reads skip this reconciliation: every slice is read once, as of the same instant,
regardless of how fast the site changes.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, chain, pairwise
from types import NoneType
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.operators.joins import union_all
from waymark.sources.content import CONTENT_TABLES, DISTRIBUTION_COLUMNS, Content
from waymark.sources.schemas import COLUMNS
from waymark.storage.scratch import materialize

_SOURCE_COLUMNS = {
    table: {name: dtype for name, dtype in COLUMNS[table].items() if name != "site_id"}
    for table in CONTENT_TABLES
}
# All steps emit three kinds of row: a site's `error`; a slice, with its predicate per table (`reads`)
# and its `leaves`, which are null until read; or a chunk of up to `_FETCH_SIZE` rows fetched by one
# `step`, stored in the column named after the source table.
_PROGRESS_SCHEMA = """site_id long, dsn string, error string, slice int, reads map<string,string>,
    leaves array<struct<checksum long, n_rows long, step int>>, instant string"""
_RESULTS_SCHEMA = f"{_PROGRESS_SCHEMA}, step int, n_rows long, " + ", ".join(
    f"{table} array<struct<{', '.join(map(' '.join, columns.items()))}, leaf int>>"
    for table, columns in _SOURCE_COLUMNS.items()
)
_FETCH_SIZE = 5_000
_CHECKSUM_MODULUS = 1 << 63
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class DatabaseConfig:
    """Configuration for reading the site databases. The defaults target MySQL.

    `connect` takes a site's `dsn` and returns a DB-API connection. It runs on the executors, so look
    up credentials there. `relations` overrides the SQL relation that a table is selected from. Each
    relation must provide the declared columns except `site_id`, with arrays encoded as JSON, and
    may use a `{site_id}` placeholder. `row_hash` is a SQL expression for a non-negative hash of
    `{columns}`. A site that fails, or whose changed leaves hold more than `rows_per_slice` rows, is
    tried up to `attempts` times; the final comparison rereads everything that changed.

    For databases with point-in-time reads, `current_instant` is a query for the current instant and
    `begin_as_of` is the statement that pins a connection to `{instant}`. Set both or neither.
    """

    connect: Callable[[str], Any]
    relations: Mapping[str, str] = field(default_factory=dict)
    begin: str = "START TRANSACTION WITH CONSISTENT SNAPSHOT"
    row_hash: str = "crc32(json_array({columns}))"
    rows_per_slice: int = 500_000
    leaves_per_slice: int = 251
    attempts: int = 3
    current_instant: str | None = None
    begin_as_of: str | None = None

    def __post_init__(self) -> None:
        if bool(self.current_instant) != ("{instant}" in (self.begin_as_of or "")):
            raise ValueError(
                "current_instant goes together with a begin_as_of that has {instant}"
            )

    def relation(self, table: str, site_id: int) -> str:
        """Return the SQL relation for one site's table."""
        return self.relations.get(table, table).format(site_id=site_id)

    def hash_of(self, table: str) -> str:
        """Return the SQL expression that hashes a row of `table`."""
        return self.row_hash.format(columns=", ".join(_SOURCE_COLUMNS[table]))


def copy_sites(
    catalog: DataFrame, databases: DatabaseConfig
) -> tuple[Content, DataFrame]:
    """Snapshot the sites in `catalog` (`site_id`, `dsn`) and return their content and a report.

    The report has one row per site with `n_slices`, `n_rows`, `n_rows_fetched` (including rereads),
    `error` and `status`. The status is 'copied', or 'unreadable' if the database failed or a value
    could not be cast to its column type. The content includes only copied sites.
    """
    if databases.attempts < 1 or databases.leaves_per_slice < 2:
        raise ValueError(
            "a snapshot needs at least one attempt, and a slice at least two leaves"
        )
    unplanned_sites = catalog.select("site_id", "dsn")
    retry_slices = []
    results = []
    finished_sites = []
    for attempts_left in reversed(range(databases.attempts)):
        planned_slices = _run_on_executors(
            unplanned_sites, ["site_id"], partial(_plan_site_slices, databases)
        )
        read = partial(_read_slice, _ReadPass(databases, len(results)))
        results.append(
            _run_on_executors(
                union_all([planned_slices, *retry_slices]), ["site_id", "slice"], read
            )
        )
        reconcile = partial(
            _reconcile_site, _ReadPass(databases, len(results)), not attempts_left
        )
        results.append(
            _run_on_executors(
                _aggregate_progress_by_site(results[-1]), ["site_id"], reconcile
            )
        )

        sites = materialize(_aggregate_progress_by_site(results[-1]), "sites")
        if not attempts_left or sites.where("NOT is_copied").isEmpty():
            finished_sites.append(sites)
            break
        finished_sites.append(sites.where("is_copied"))
        unplanned_sites = sites.where("error IS NOT NULL").select("site_id", "dsn")
        incomplete_sites = sites.where("error IS NULL AND NOT is_copied")
        retry_slices = [incomplete_sites.select("site_id", "dsn", inline("slices"))]
    chunks = union_all(results).where("step IS NOT NULL")
    return _content(chunks, union_all(finished_sites)), _build_report(
        chunks, union_all(finished_sites)
    )


@dataclass(frozen=True)
class _ReadPass:
    """One pass over the databases. `step` identifies the rows fetched by this pass."""

    databases: DatabaseConfig
    step: int


def _aggregate_progress_by_site(results: DataFrame) -> DataFrame:
    is_copied_expr = (
        "every(error IS NULL AND forall(leaves, leaf -> leaf IS NOT NULL)) AS is_copied"
    )
    slices_expr = (
        "collect_list(if(error IS NULL, struct(slice, reads, leaves), NULL)) AS slices"
    )
    progress = results.where("step IS NULL").groupBy("site_id", "dsn")
    return progress.agg(
        expr("min(error) AS error"), expr(is_copied_expr), expr(slices_expr)
    )


def _content(chunks: DataFrame, sites: DataFrame) -> Content:
    """Build the content tables from `chunks`, keeping only the latest read of each leaf."""
    slices = sites.where("is_copied").select("site_id", inline("slices"))
    latest_steps = slices.selectExpr("site_id", "slice", "leaves.step AS steps")

    def load_table(table: str) -> DataFrame:
        table_chunks = chunks.where(col(table).isNotNull()).join(
            latest_steps, ["site_id", "slice"]
        )
        latest_rows_expr = f"inline(filter({table}, row -> steps[row.leaf] = step))"
        return table_chunks.selectExpr("site_id", latest_rows_expr).drop("leaf")

    return Content(load_table)


def _build_report(chunks: DataFrame, sites: DataFrame) -> DataFrame:
    fetched_counts = chunks.groupBy("site_id").agg(expr("sum(n_rows) AS n_fetched"))
    n_rows_expr = (
        "aggregate(flatten(slices.leaves), 0L, (total, leaf) -> total + leaf.n_rows)"
    )
    report = sites.join(fetched_counts, "site_id", "left").selectExpr(
        "site_id",
        "if(is_copied, 'copied', 'unreadable') AS status",
        "CAST(size(slices) AS BIGINT) AS n_slices",
        f"if(is_copied, {n_rows_expr}, 0) AS n_rows",
        "coalesce(n_fetched, 0) AS n_rows_fetched",
        "error",
    )
    return materialize(report, "report")


def _run_on_executors(
    df: DataFrame, partition_by: list[str], task_fn: Callable[[dict], Iterable[dict]]
) -> DataFrame:
    """Run `task_fn` on the executors for each row of `df`. Exceptions become rows with `error`."""
    schema = StructType.fromDDL(_RESULTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def run_task(task: dict) -> Iterator[dict]:
        site = {"site_id": task["site_id"], "dsn": task["dsn"]}
        try:
            for result in (
                [{"error": task["error"]}] if task.get("error") else task_fn(task)
            ):
                yield site | result
        except Exception as error:
            yield site | {"error": repr(error)}

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks = (task for batch in batches for task in batch.to_pylist())
        return _to_record_batches(map(run_task, tasks), arrow_schema)

    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    tasks = df.drop("step", "n_rows", *CONTENT_TABLES).repartition(
        n_partitions, *partition_by
    )
    return materialize(tasks.mapInArrow(run_partition, schema), "database")


def _to_record_batches(
    task_results: Iterable[Iterable[dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert results to Arrow in batches that span tasks, since most sites have few rows per table.

    A value that cannot be cast to its column type ends only its own task's results, with an `error`.
    """

    def batch_results() -> Iterator[list[tuple[int, dict]]]:
        buffer, n_buffered_rows = [], 0
        for task_id, results in enumerate(task_results):
            for result in results:
                if task_id == failed_task_id:
                    break
                buffer.append((task_id, result))
                n_buffered_rows += result.get("n_rows", 1)
                if n_buffered_rows >= _FETCH_SIZE:
                    yield buffer
                    buffer, n_buffered_rows = [], 0
        yield buffer

    failed_task_id = None
    for batch in batch_results():
        try:
            yield _to_record_batch([result for _, result in batch], schema)
        except Exception:
            for task_id, result in batch:
                try:
                    if task_id != failed_task_id:
                        yield _to_record_batch([result], schema)
                except Exception as error:
                    failed_task_id, site = task_id, {
                        "site_id": result["site_id"],
                        "dsn": result["dsn"],
                    }
                    yield _to_record_batch([site | {"error": repr(error)}], schema)


def _to_record_batch(results: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def convert_column(column: pa.Field) -> pa.Array:
        values = [result.get(column.name) for result in results]
        if column.name in _SOURCE_COLUMNS and any(values):
            return _chunks_to_arrow_array(column, values)
        return pa.array(values, column.type)

    return pa.RecordBatch.from_arrays(list(map(convert_column, schema)), schema=schema)


def _chunks_to_arrow_array(
    table_field: pa.Field, chunks: list[Sequence | None]
) -> pa.Array:
    """Convert fetched rows to their declared types. One chunk never affects another's conversion."""
    fields = list(table_field.type.value_type)
    offsets = [0, *accumulate(len(chunk or ()) for chunk in chunks)]

    def convert_column(column: pa.Field, values: Sequence) -> pa.Array:
        bounds = sorted(set(offsets)) if _has_mixed_types(values) else (0, len(values))
        segments = (values[start:end] for start, end in pairwise(bounds))
        return pa.concat_arrays(
            [_to_arrow_array(table_field.name, column, segment) for segment in segments]
        )

    columns = list(
        map(convert_column, fields, zip(*chain.from_iterable(filter(None, chunks))))
    )
    records = pa.StructArray.from_arrays(columns, fields=fields)
    null_mask = pa.array([chunk is None for chunk in chunks])
    return pa.ListArray.from_arrays(offsets, records, table_field.type, mask=null_mask)


def _plan_site_slices(databases: DatabaseConfig, site: dict) -> Iterator[dict]:
    """Plan a site's slices: slice 0 for all small tables, then one per partition of a large table."""
    with _transaction(databases, site) as cursor:
        relations = (
            databases.relation(table, site["site_id"]) for table in CONTENT_TABLES
        )
        count_queries = ", ".join(
            f"(SELECT count(*) FROM {relation} t)" for relation in relations
        )
        cursor.execute(f"SELECT {count_queries}")
        row_counts = zip(CONTENT_TABLES, cursor.fetchall()[0])
        predicates = {
            table: _build_slice_predicates(databases, site, table, n_rows, cursor)
            for table, n_rows in row_counts
        }
        large_table_reads = [
            {table: predicate}
            for table in predicates
            for predicate in predicates[table]
        ]
        instant = None
        if large_table_reads and databases.current_instant:
            cursor.execute(databases.current_instant)
            instant = str(cursor.fetchall()[0][0])
    small_table_reads = {
        table: _ALL_ROWS_PREDICATE for table in predicates if not predicates[table]
    }
    unread_leaves = [None] * (
        databases.leaves_per_slice if large_table_reads and instant is None else 1
    )
    for slice_id, reads in enumerate([small_table_reads, *large_table_reads]):
        yield {
            "slice": slice_id,
            "reads": reads,
            "leaves": unread_leaves,
            "instant": instant,
        }


def _build_slice_predicates(
    databases: DatabaseConfig, site: dict, table: str, n_rows: int, cursor
) -> list[str]:
    """Return predicates that split a table evenly despite skewed ids, or none for a small table."""
    if n_rows <= databases.rows_per_slice:
        return []
    column = DISTRIBUTION_COLUMNS.get(table)
    relation = databases.relation(table, site["site_id"])
    if not _is_range_partitioned(table):
        n_partitions = math.ceil(n_rows / databases.rows_per_slice)
        partition_expr = f"{databases.hash_of(table)} % {n_partitions}"
        return [
            f"{partition_expr} = {partition_id}" for partition_id in range(n_partitions)
        ]
    cursor.execute(f"""SELECT DISTINCT id
            FROM (SELECT {column} AS id, row_number() OVER (ORDER BY {column}) - 1 AS n
                  FROM {relation} t WHERE {column} IS NOT NULL) numbered
            WHERE n > 0 AND n % {databases.rows_per_slice} = 0
            ORDER BY id""")
    bounds = [int(bound) for (bound,) in cursor.fetchall()]
    if not bounds:
        return []
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _is_range_partitioned(table: str) -> bool:
    """Return whether the table is partitioned by id range rather than by row hash."""
    return COLUMNS[table].get(DISTRIBUTION_COLUMNS.get(table)) == "bigint"


def _read_slice(reading: _ReadPass, part: dict) -> Iterator[dict]:
    if all(part["leaves"]):
        yield part
        return
    with _transaction(reading.databases, part) as cursor:
        yield from _read_leaves(reading, part["site_id"], part, cursor)


def _reconcile_site(
    reading: _ReadPass, must_settle: bool, site: dict
) -> Iterator[dict]:
    """Find the leaves that have changed in the database.

    They are reread in the same transaction if they hold few rows or `must_settle` is set.
    """
    databases = reading.databases
    site_id = site["site_id"]
    slices = site["slices"]
    if len(slices) == 1 or databases.current_instant:
        yield from slices
        return
    with _transaction(databases, site) as cursor:
        n_stale_rows, checksums = 0, _compute_leaf_checksums(
            databases, site_id, slices, cursor
        )
        for part in slices:
            for leaf_id, (checksum, n_rows) in enumerate(checksums[part["slice"]]):
                fetched_leaf = part["leaves"][leaf_id]
                if (fetched_leaf["checksum"], fetched_leaf["n_rows"]) != (
                    checksum % _CHECKSUM_MODULUS,
                    n_rows,
                ):
                    part["leaves"][leaf_id] = None
                    n_stale_rows += n_rows
        should_reread = must_settle or n_stale_rows <= databases.rows_per_slice
        for part in slices:
            if should_reread and not all(part["leaves"]):
                yield from _read_leaves(reading, site_id, part, cursor)
            else:
                yield part


def _read_leaves(
    reading: _ReadPass, site_id: int, part: dict, cursor
) -> Iterator[dict]:
    """Yield row chunks for a slice's unread leaves, then the slice with those leaves populated."""
    databases = reading.databases
    n_leaves = len(part["leaves"])
    unread_leaf_ids = ", ".join(
        str(leaf_id) for leaf_id, leaf in enumerate(part["leaves"]) if not leaf
    )
    leaves = [
        leaf or {"checksum": 0, "n_rows": 0, "step": reading.step}
        for leaf in part["leaves"]
    ]

    def assign_to_leaf(row: Sequence) -> tuple:
        row_hash = int(row[-1])
        leaf = leaves[row_hash % n_leaves]
        leaf["checksum"] = (leaf["checksum"] + row_hash) % _CHECKSUM_MODULUS
        leaf["n_rows"] += 1
        return (*row[:-1], row_hash % n_leaves)

    for table, predicate in part["reads"]:
        # A site read at a single point in time is never reconciled, so it needs no hashes.
        hash_expr = databases.hash_of(table) if n_leaves > 1 else "0"
        if any(part["leaves"]):
            predicate = (
                f"({predicate}) AND ({hash_expr}) % {n_leaves} IN ({unread_leaf_ids})"
            )
        cursor.execute(f"""SELECT {", ".join(_SOURCE_COLUMNS[table])}, {hash_expr}
                FROM {databases.relation(table, site_id)} t WHERE {predicate}""")
        while rows := cursor.fetchmany(_FETCH_SIZE):
            if n_leaves > 1:
                rows = list(map(assign_to_leaf, rows))
            else:
                leaves[0]["n_rows"] += len(rows)
            yield {
                "slice": part["slice"],
                "step": reading.step,
                "n_rows": len(rows),
                table: rows,
            }
    yield part | {"leaves": leaves}


def _to_arrow_array(table: str, column: pa.Field, values: Sequence) -> pa.Array:
    """Cast a column's values to its declared type. Only zero dates are coerced to null."""
    try:
        if pa.types.is_list(column.type):
            lists = (
                json.loads(value) if isinstance(value, str | bytes) else value
                for value in values
            )
            return pa.array(lists, column.type)
        # Database clients return values they cannot convert, such as zero dates, as strings.
        if _has_mixed_types(values):
            values = [None if value is None else str(value) for value in values]
        raw_array = pa.array(values)
        if pa.types.is_temporal(column.type) and pa.types.is_string(raw_array.type):
            raw_array = pc.if_else(
                pc.starts_with(raw_array, "0000-00-00"), None, raw_array
            )
        return raw_array.cast(column.type)
    except (ValueError, pa.ArrowException) as error:
        raise ValueError(f"{table}.{column.name}: {error}") from None


def _has_mixed_types(values: Sequence) -> bool:
    return len(set(map(type, values)) - {NoneType}) > 1


def _compute_leaf_checksums(
    databases: DatabaseConfig, site_id: int, slices: list[dict], cursor
) -> dict[int, list]:
    """Compute each leaf's hash sum and row count in the database, keyed by slice.

    Hash partitions cannot use an index, so all of a table's hash partitions share a single scan.
    """
    n_leaves = len(slices[0]["leaves"])
    scans = []
    hash_slices_by_table = {}
    checksums = {part["slice"]: [[0, 0] for _ in range(n_leaves)] for part in slices}
    for part in slices:
        for table, predicate in part["reads"]:
            if _is_range_partitioned(table):
                scans.append((table, predicate, [part["slice"]]))
            else:
                hash_slices_by_table.setdefault(table, []).append(part["slice"])
    scans += (
        (table, _ALL_ROWS_PREDICATE, sorted(slice_ids))
        for table, slice_ids in hash_slices_by_table.items()
    )
    for table, predicate, slice_ids in scans:
        cursor.execute(
            f"""SELECT row_hash % {len(slice_ids) * n_leaves}, sum(row_hash), count(*)
                FROM (SELECT {databases.hash_of(table)} AS row_hash
                      FROM {databases.relation(table, site_id)} t WHERE {predicate}) hashed
                GROUP BY 1"""
        )
        for remainder, checksum, n_rows in cursor.fetchall():
            leaf = checksums[slice_ids[int(remainder) % len(slice_ids)]][
                int(remainder) % n_leaves
            ]
            leaf[0] += int(checksum)
            leaf[1] += n_rows
    return checksums


@contextmanager
def _transaction(databases: DatabaseConfig, site: dict) -> Iterator[Any]:
    with closing(databases.connect(site["dsn"])) as connection:
        cursor = connection.cursor()
        if site.get("instant") is None:
            cursor.execute(databases.begin)
        else:
            cursor.execute(databases.begin_as_of.format(instant=site["instant"]))
        yield cursor
