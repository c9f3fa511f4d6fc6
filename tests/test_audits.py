"""Tests for the output tables and parameters of the audit jobs."""

import re
from datetime import date

from tests.support import assert_same_rows, post, site, write_export
from waymark.plans import audits
from waymark.storage.tables import Table


def test_invalid_entry_is_quarantined_once_with_all_errors(spark, tmp_path, output):
    valid_entry = {"site_id": 1, "loc": "https://s1.example/ok", "priority": 1.0}
    invalid_entry = {
        "site_id": 1,
        "loc": "/é",
        "lastmod": date(2024, 7, 1),
        "changefreq": "",
        "priority": 2.0,
    }
    source = write_export(
        tmp_path / "source",
        sites=[site(1)],
        extra_entries=[valid_entry, valid_entry, invalid_entry],
    )

    audits.validate_entries(spark, source, output=output)

    valid_df = Table(spark, f"{output}/valid_entries").read()
    assert [row.loc for row in valid_df.collect()] == [valid_entry["loc"]] * 2
    problems = [
        "outside_home",
        "unencoded",
        "future_lastmod",
        "bad_changefreq",
        "bad_priority",
    ]
    invalid_df = Table(spark, f"{output}/invalid_entries").read()
    assert invalid_df.select("loc", "problems").collect() == [("/é", problems)]


def test_permalink_migration_writes_redirects_for_new_structure(
    spark, tmp_path, output
):
    posts = [post(1, 1), post(1, 2), post(1, 3, post_type="page", post_name="2")]
    source = write_export(tmp_path / "source", sites=[site(1, home="h")], posts=posts)

    audits.permalink_migration_map(spark, source, output, structure="/%post_id%/")

    assert_same_rows(
        Table(spark, f"{output}/redirects").read(),
        [(1, 1, "h/p1/", "h/1/", False), (1, 2, "h/p2/", "h/2/", True)],
    )
