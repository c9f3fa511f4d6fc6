from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, read_files
from waymark.storage import folders, tables
from waymark.storage.files import FileStore
from waymark.storage.scratch import create_scratch_folder, scratch_scope
from waymark.storage.tables import Table


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "k long, v string").coalesce(1)


@pytest.fixture
def table(spark, output):
    return Table(spark, output, key=["k"])


def test_upsert_replaces_all_rows_for_matching_keys(spark, table, rows):
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")))
    snapshot_df = table.read()
    written_df = table.upsert(
        rows((1, "e"), (4, "f")), clear=rows((2, None), (4, None))
    )

    assert_same_rows(written_df, [(1, "e"), (4, "f")])
    assert_same_rows(
        Table(spark, table.path).read(), [(1, "e"), (3, "d"), (3, "d"), (4, "f")]
    )
    assert snapshot_df.count() == 5


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "old")))
    failing_df = rows((1, "new")).selectExpr("k", "STRING(raise_error('stopped')) AS v")
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_same_rows(table.read(), [(1, "old")])

    table.upsert(rows((2, "later")))
    assert_same_rows(table.read(), [(1, "old"), (2, "later")])


def test_compacts_deltas_without_deleting_superseded_versions(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    for step in range(4):
        table.upsert(rows((0, str(step)), (step + 1, "x")))

    assert_same_rows(table.read(), [(0, "3"), (1, "x"), (2, "x"), (3, "x"), (4, "x")])
    superseded = [Path(path) for path in table.superseded()]
    assert [path.name for path in superseded] == [
        "00000001-full",
        "00000002-delta",
        "00000003-delta",
    ]
    assert all(path.exists() for path in superseded)


def test_small_upserts_do_not_rewrite_large_table(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    table.replace(spark.range(5000).selectExpr("id AS k", "md5(STRING(id)) AS v"))
    for step in range(3):
        table.upsert(rows((0, str(step))), clear=rows((step + 1, None)))

    assert table.live_versions() == ["00000001-full", "00000006-merged"]
    assert_same_rows(table.read().where("k < 4"), [(0, "2")])
    assert table.read().count() == 4997
    assert len(table.superseded()) == 4


def test_reading_missing_table_requires_fallback_schema(table):
    assert not table.exists()
    assert table.read(if_absent={"k": "long"}).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
    assert folders.exists(spark, unscoped_dir)
    assert not folders.exists(spark, scoped_dir)
    assert unscoped_dir.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_file_store_rejects_path_traversal(spark, tmp_path):
    store = FileStore.at(spark, str(tmp_path / "a root é%20"))
    store.put("/host:80/x y", "f.gz", b"as given")
    with pytest.raises(ValueError, match="would leave"):
        store.put("/a/../..", "f", b"")
    assert read_files(tmp_path) == {"a root é%20/host:80/x y/f.gz": b"as given"}
