"""Helpers for building small exports and comparing results."""

import gzip
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from waymark.definitions import build_definition_sql
from waymark.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

JUNE = datetime(2024, 6, 1, tzinfo=timezone.utc)


def arrow_type(spark_type: str) -> pa.DataType:
    if spark_type.startswith("array<"):
        return pa.list_(arrow_type(spark_type.removeprefix("array<")[:-1]))
    if spark_type.startswith("struct<"):
        fields = (
            field.split(":")
            for field in spark_type.removeprefix("struct<")[:-1].split(",")
        )
        return pa.struct(
            [(name, arrow_type(field_type)) for name, field_type in fields]
        )
    return _ARROW_TYPES[spark_type]


def append_parquet_file(source, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to an export table, filling missing columns with nulls."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: arrow_type(dtype) for name, dtype in COLUMNS[table].items()}
    )
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_export(source, **tables: list[dict]) -> str:
    """Write an export and return its path. Omitted tables are written empty."""
    for table in COLUMNS:
        append_parquet_file(source, table, tables.get(table, []))
    return str(source)


def read_export(source) -> dict[str, list[dict]]:
    paths = {table: Path(source) / f"{table}.parquet" for table in COLUMNS}
    return {
        table: pq.read_table(path).to_pylist()
        for table, path in paths.items()
        if path.exists()
    }


def sql(source, query: str) -> pa.Table:
    """Run a DuckDB query over the tables of an export."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            path = Path(source) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return conn.sql(query).to_arrow_table()


def run_sql_definition(source, name: str) -> pa.Table:
    """Run the library's SQL definition of `name` against an export."""
    return sql(source, build_definition_sql(name))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(result) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows, rounding floats."""
    rows = to_records(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(_normalize_value(row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def read_files(directory) -> dict[str, bytes]:
    """Recursively read all files, including hidden ones, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def read_published_urls(output, directory: str) -> list[str]:
    """Return the URLs from all gzipped sitemap files in a published directory."""
    files = sorted(Path(output, "www", directory).glob("*.xml.gz"))
    trees = (
        ElementTree.fromstring(gzip.decompress(file.read_bytes())) for file in files
    )
    return [loc.text for tree in trees for loc in tree.iterfind("{*}url/{*}loc")]


def site(site_id: int, **settings) -> dict:
    home = f"https://s{site_id}.example"
    return {"site_id": site_id, "home": home, "subdomain_install": True} | settings


def post(site_id: int, post_id: int, day: str = "2024-06-01", **columns) -> dict:
    return {
        "site_id": site_id,
        "post_id": post_id,
        "post_type": "post",
        "post_status": "publish",
        "post_password": "",
        "post_parent": 0,
        "post_author": 1,
        "post_name": f"p{post_id}",
        "post_date": datetime.fromisoformat(day),
        "post_modified": datetime.fromisoformat(day),
    } | columns


def save(event_id: int, site_id: int, seconds: float, **columns) -> dict:
    """Build a save event timestamped `seconds` after the start of June 2024."""
    return {
        "event_id": event_id,
        "site_id": site_id,
        "ts": at(seconds),
        "received_at": at(seconds),
        "post_id": 1,
        "post_status": "publish",
        "post_password": "",
        "is_revision": False,
        "can_edit": True,
    } | columns


def form(save_id: int, site_id: int, seconds: float, **columns) -> dict:
    """Build an authorized settings save timestamped `seconds` after the start of June 2024."""
    auth_flags = {"can_manage": True, "token_ok": True}
    return (
        {"save_id": save_id, "site_id": site_id, "ts": at(seconds)}
        | auth_flags
        | columns
    )


def at(seconds: float) -> datetime:
    return JUNE + timedelta(seconds=seconds)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{value + 0.0:.9g}" if isinstance(value, float) else value
