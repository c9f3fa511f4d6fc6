import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    form,
    post,
    site,
    write_export,
)
from waymark.plans import ingest
from waymark.plans.sections import archive_entries, post_entries
from waymark.sources.export import SchemaError, read_table
from waymark.storage.tables import Table


def test_job_requires_only_the_tables_it_reads(spark, tmp_path):
    append_parquet_file(tmp_path, "sites", [site(1)])
    append_parquet_file(tmp_path, "posts", [post(1, 1)])
    assert archive_entries(spark, str(tmp_path)).count() == 3
    with pytest.raises(FileNotFoundError, match="postmeta"):
        post_entries(spark, str(tmp_path))


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path, output):
    source = write_export(tmp_path / "source")
    invalid_table = pa.table({"site_id": [1], "term_id": ["one"]})
    pq.write_table(invalid_table, f"{source}/terms.parquet/part-000.parquet")

    with pytest.raises(SchemaError) as exc_info:
        ingest.load_content(spark, source, output)

    expected_errors = (
        "column slug is missing; column term_id is string, expected bigint"
    )
    assert str(exc_info.value) == f"terms: {expected_errors}"
    assert not (tmp_path / "output").exists()


def test_defaults_missing_settings_and_upgrades_old_versions(spark, tmp_path, output):
    raw_settings = {
        "site_id": [1, 2, 3],
        "home": ["a", "b", "c"],
        "settings_version": [None, "2.5", "10.1"],
    }
    pq.write_table(pa.table(raw_settings), tmp_path / "sites.parquet")

    ingest.resolve_site_settings(spark, str(tmp_path), output)

    resolved_df = Table(spark, f"{output}/resolved_settings").read()
    assert_same_rows(
        resolved_df.select("site_id", "settings_version", "inc_tags", "posts_per_page"),
        [(1, "3.0", True, 10), (2, "3.0", True, 10), (3, "10.1", True, 10)],
    )


def test_rejects_invalid_saves_with_reason_and_ignores_stale_saves(
    spark, tmp_path, output
):
    sites = [site(1), site(2), site(3)]
    invalid_saves = [
        form(2, 2, 0, can_manage=None),
        form(3, 2, 0, token_ok=False),
        form(4, 9, 0),
    ]
    first_batch = [form(1, 1, 100, exclude_pages="5"), *invalid_saves, *invalid_saves]
    second_batch = [
        form(5, 1, 50, exclude_pages="6"),
        form(6, 3, 50, exclude_pages="7"),
        invalid_saves[0],
    ]

    for name, saves in (("first", first_batch), ("second", second_batch)):
        source = write_export(tmp_path / name, sites=sites, settings_saves=saves)
        settings_df = ingest.apply_settings_saves(spark, source, output)

    assert_same_rows(
        settings_df.select("site_id", "save_id", "inc_tags", "exclude_pages"),
        [(1, 1, False, "5"), (2, None, True, ""), (3, 6, False, "7")],
    )
    assert_same_rows(
        Table(spark, f"{output}/refused_saves").read().select("save_id", "reason"),
        [(2, "not_allowed"), (3, "bad_token"), (4, "unknown_site")],
    )
    assert_same_rows(
        Table(spark, f"{output}/rebuild_requests").read().select("site_id"),
        [(1,), (3,)],
    )
