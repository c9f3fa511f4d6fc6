"""Tests for live database snapshots, using SQLite files with synthetic data as the sources."""

import json
import sqlite3
import zlib
from contextlib import closing
from datetime import date

import pytest

from tests.support import assert_same_rows, post, site, write_export
from waymark.plans.ingest import snapshot_live_databases
from waymark.sources.content import CONTENT_TABLES
from waymark.sources.databases import DatabaseConfig
from waymark.sources.export import read_table
from waymark.sources.schemas import COLUMNS
from waymark.storage.tables import Table


def sqlite_databases(
    before_each_transaction=lambda dsn, conn: None, **options
) -> DatabaseConfig:
    def connect(dsn):
        conn = sqlite3.connect(dsn, timeout=60)
        conn.create_function("crc32", 1, lambda text: zlib.crc32(text.encode()))
        with conn:
            before_each_transaction(dsn, conn)
        return conn

    return DatabaseConfig(connect, begin="BEGIN", **options)


def write_site_databases(directory, tables: dict[str, list[dict]]) -> str:
    """Write one database per site and an export that lists their DSNs."""

    def to_sqlite_value(value):
        if isinstance(value, list):
            return json.dumps(value)
        return str(value) if isinstance(value, date | float) else value

    catalog = [
        {"site_id": s["site_id"], "dsn": f"{directory}/{s['site_id']}.db"}
        for s in tables["sites"]
    ]
    for entry in catalog:
        with closing(sqlite3.connect(entry["dsn"])) as conn, conn:
            for table in CONTENT_TABLES:
                columns = [name for name in COLUMNS[table] if name != "site_id"]
                site_rows = (
                    row
                    for row in tables.get(table, [])
                    if row["site_id"] == entry["site_id"]
                )
                conn.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
                conn.executemany(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})",
                    (
                        [to_sqlite_value(row.get(name)) for name in columns]
                        for row in site_rows
                    ),
                )
    return write_export(directory / "source", site_databases=catalog)


def test_snapshot_is_consistent_under_concurrent_writes(spark, tmp_path, output):
    tables = {
        "sites": [site(1), site(2)],
        "postmeta": [{"site_id": 1, "post_id": n, "meta_value": ""} for n in range(9)],
        "extra_entries": [
            {"site_id": n, "loc": str(loc)} for n in (1, 2) for loc in range(9)
        ],
    }

    def update_rows(dsn, conn):
        if dsn.endswith("1.db"):
            conn.execute("UPDATE postmeta SET meta_value = meta_value || 'x'")
            conn.execute(
                "UPDATE sites SET exclude_pages = (SELECT meta_value FROM postmeta)"
            )

    db_config = sqlite_databases(update_rows, rows_per_slice=5, attempts=2)
    report = snapshot_live_databases(
        spark, write_site_databases(tmp_path, tables), db_config, output
    )

    counts_df = report.drop("error", "n_rows_fetched")
    assert_same_rows(counts_df, [(1, "copied", 5, 19), (2, "copied", 3, 10)])
    (version,) = (
        read_table(spark, output, "sites").select("exclude_pages").dropna().first()
    )
    assert_same_rows(
        read_table(spark, output, "postmeta").select("meta_value"), [(version,)] * 9
    )


def test_refetches_only_changed_leaf_ranges(spark, tmp_path, output):
    tables = {
        "sites": [site(1, posts_per_page=0)],
        "posts": [post(1, n) for n in range(3000)],
    }

    def update_one_post(_, conn):
        conn.execute("UPDATE sites SET posts_per_page = posts_per_page + 1")
        (update_count,) = conn.execute("SELECT posts_per_page FROM sites").fetchone()
        conn.execute(
            "UPDATE posts SET post_id = -post_id WHERE post_id = ?",
            [update_count * 211],
        )

    db_config = sqlite_databases(update_one_post, rows_per_slice=500)
    report = snapshot_live_databases(
        spark, write_site_databases(tmp_path, tables), db_config, output
    ).first()

    assert (report.status, report.n_slices, report.n_rows) == ("copied", 7, 3001)
    assert report.n_rows < report.n_rows_fetched < 1.05 * report.n_rows
    n_updates = read_table(spark, output, "sites").first().posts_per_page
    updated_ids = range(211, 211 * n_updates + 1, 211)
    assert_same_rows(
        read_table(spark, output, "posts").select("post_id"),
        [(-n if n in updated_ids else n,) for n in range(3000)],
    )


def test_bulk_update_is_refetched_slice_by_slice(spark, tmp_path, output):
    tables = {
        "sites": [site(1, posts_per_page=0)],
        "posts": [post(1, n) for n in range(600)],
    }

    def count_and_update_once(_, conn):
        conn.execute("UPDATE sites SET posts_per_page = posts_per_page + 1")
        # The first consistency check follows one planning transaction and seven slice reads.
        if conn.execute("SELECT posts_per_page FROM sites").fetchone() == (9,):
            conn.execute("UPDATE posts SET post_name = 'new' WHERE post_id < 200")

    db_config = sqlite_databases(count_and_update_once, rows_per_slice=100)
    report = snapshot_live_databases(
        spark, write_site_databases(tmp_path, tables), db_config, output
    ).first()

    assert report.n_rows_fetched - 601 - 200 in (1, 2)
    assert read_table(spark, output, "sites").first().posts_per_page == 9 + 3 + 1
    assert_same_rows(
        read_table(spark, output, "posts").select("post_id", "post_name"),
        [(n, "new" if n < 200 else f"p{n}") for n in range(600)],
    )


def test_time_travel_reads_each_row_once_despite_concurrent_writes(
    spark, tmp_path, output
):
    tables = {
        "sites": [site(1)],
        "posts": [post(1, n, post_author=0) for n in range(600)],
    }

    def update_all_posts(_, conn):
        conn.execute("CREATE TABLE IF NOT EXISTS history AS SELECT * FROM posts")
        conn.execute("UPDATE posts SET post_author = post_author + 1")
        conn.execute("INSERT INTO history SELECT * FROM posts")

    db_config = sqlite_databases(
        update_all_posts,
        rows_per_slice=100,
        current_instant="SELECT max(post_author) FROM posts",
        begin_as_of="CREATE TEMP VIEW posts AS SELECT * FROM history WHERE post_author = {instant}",
    )
    report = snapshot_live_databases(
        spark, write_site_databases(tmp_path, tables), db_config, output
    )

    assert_same_rows(report, [(1, "copied", 7, 601, 601, None)])
    posts_df = read_table(spark, output, "posts").select("post_id", "post_author")
    assert_same_rows(posts_df, [(n, 1) for n in range(600)])
    with closing(sqlite3.connect(tmp_path / "1.db")) as conn:
        n_transactions = conn.execute("SELECT max(post_author) FROM posts").fetchone()
    assert n_transactions == (1 + 7,)


@pytest.mark.parametrize(
    "half", [{"current_instant": "SELECT 1"}, {"begin_as_of": "{instant}"}]
)
def test_time_travel_requires_both_statements(half):
    with pytest.raises(ValueError, match="goes together"):
        sqlite_databases(**half)


def test_unreadable_site_retains_previous_snapshot(spark, tmp_path, output):
    posts = [post(1, 1), post(1, 2), post(2, 1), post(3, 1)]
    source = write_site_databases(
        tmp_path, {"sites": [site(n) for n in (1, 2, 3)], "posts": posts}
    )
    snapshot_live_databases(spark, source, sqlite_databases(), output)

    def inject_faults(dsn, conn):
        conn.execute(
            "UPDATE posts SET post_name = 'new', post_date = '0000-00-00 00:00:00'"
        )
        conn.execute("UPDATE posts SET post_author = '7' WHERE post_id = 2")
        if dsn.endswith("2.db"):
            conn.execute("UPDATE sites SET blog_public = 'never'")
        if dsn.endswith("3.db"):
            raise sqlite3.OperationalError("connection refused")

    db_config = sqlite_databases(inject_faults, attempts=1)
    report = sorted(snapshot_live_databases(spark, source, db_config, output).collect())

    assert [row.status for row in report] == ["copied", "unreadable", "unreadable"]
    assert (
        "sites.blog_public" in report[1].error
        and "connection refused" in report[2].error
    )
    posts_df = read_table(spark, output, "posts")
    assert_same_rows(
        posts_df.selectExpr("site_id", "post_name", "post_author", "post_date IS NULL"),
        [
            (1, "new", 1, True),
            (1, "new", 7, True),
            (2, "p1", 1, False),
            (3, "p1", 1, False),
        ],
    )


def test_interrupted_snapshot_is_not_visible_to_readers(
    spark, tmp_path, output, monkeypatch
):
    source = write_site_databases(tmp_path, {"sites": [site(1)], "posts": [post(1, 1)]})
    snapshot_live_databases(spark, source, sqlite_databases(), output)

    def fail_on_terms_table(table, df, **options):
        if table.path.endswith("terms"):
            raise RuntimeError("lost the machine")
        return original_replace(table, df, **options)

    original_replace = Table.replace
    monkeypatch.setattr(Table, "replace", fail_on_terms_table)
    db_config = sqlite_databases(
        lambda _, conn: conn.execute("UPDATE posts SET post_name = 'new'")
    )
    with pytest.raises(RuntimeError, match="lost the"):
        snapshot_live_databases(spark, source, db_config, output)

    assert Table(spark, f"{output}/posts").read().first().post_name == "new"
    assert read_table(spark, output, "posts").first().post_name == "p1"


def test_splits_only_large_tables_and_checksums_hash_partitions_in_one_scan(
    spark, tmp_path, output
):
    extra_entries = [{"site_id": 1, "loc": str(n)} for n in range(100)]
    tables = {
        "sites": [site(1), site(2)],
        "posts": [post(2, 1)],
        "extra_entries": extra_entries,
    }

    def log_statements(dsn, conn):
        def log(statement):
            with open(f"{dsn}.log", "a") as file:
                file.write(" ".join(statement.split()) + "\n")

        conn.set_trace_callback(log)

    db_config = sqlite_databases(log_statements, rows_per_slice=10)
    report = snapshot_live_databases(
        spark, write_site_databases(tmp_path, tables), db_config, output
    )

    assert_same_rows(
        report, [(1, "copied", 11, 101, 101, None), (2, "copied", 1, 2, 2, None)]
    )
    large_site_log, small_site_log = (
        (tmp_path / f"{n}.db.log").read_text().splitlines() for n in (1, 2)
    )
    assert not any("row_number" in statement for statement in small_site_log)
    assert (
        sum(
            "sum(row_hash)" in statement and "extra_entries" in statement
            for statement in large_site_log
        )
        == 1
    )


def test_batched_reads_isolate_values_and_errors_per_site(spark, tmp_path, output):
    # Synthetic data: names as bytes, as some databases return them, and one non-numeric author.
    site_ids = range(1, 41)
    posts = [
        post(n, 1, post_name=b"p" if n % 2 else "p", post_author=n) for n in site_ids
    ]
    posts[6]["post_author"] = "nobody"
    source = write_site_databases(
        tmp_path, {"sites": [site(n) for n in site_ids], "posts": posts}
    )

    report = snapshot_live_databases(
        spark, source, sqlite_databases(attempts=1), output
    )

    assert_same_rows(report.where("status <> 'copied'").select("site_id"), [(7,)])
    posts_df = read_table(spark, output, "posts").select(
        "site_id", "post_name", "post_author"
    )
    assert_same_rows(posts_df, [(n, "p", n) for n in site_ids if n != 7])
