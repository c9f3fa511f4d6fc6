"""URLs removed by one job are never restored by a later job on the same output."""

import gzip
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from tests.support import (
    append_parquet_file,
    read_published_urls,
    assert_same_rows,
    at,
    read_files,
    form,
    post,
    save,
    site,
    write_export,
)
from waymark.extensions.bundled import site_feed
from waymark.extensions.hooks import Contribution, Installed, per_site
from waymark.operators.documents import SitemapLayout
from waymark.plans import audits, publish
from waymark.plans.build import BuiltEntries
from waymark.plans.ingest import apply_settings_saves
from waymark.plans.stored import merge_url_table
from waymark.storage.tables import Table

SITES = [site(n, inc_archives=False) for n in (1, 2, 3)]
POSTS = [post(site_id, n) for site_id in (1, 2, 3) for n in (1, 2)]


def get_sitemap_mtime(output, site_id):
    return Path(output, f"www/s{site_id}.example/sitemap.xml").stat().st_mtime_ns


def paths(output, site_id):
    home = f"https://s{site_id}.example/"
    return [
        loc.removeprefix(home)
        for loc in read_published_urls(output, f"s{site_id}.example")
    ]


@pytest.fixture
def trashed(spark, tmp_path, output):
    """Publish all posts to `output`, then return an export in which post 2 is trashed."""
    initial_export = write_export(tmp_path / "before", sites=SITES, posts=POSTS)
    publish.write_sitemaps(spark, initial_export, output=output)
    posts = [
        row | {"post_status": "trash"} if row["post_id"] == 2 else row for row in POSTS
    ]
    save_events = [save(1, 1, 0, post_id=2, post_status="trash")] * 2
    return write_export(
        tmp_path / "after", sites=SITES, posts=posts, save_events=save_events
    )


def test_save_event_rebuilds_only_its_site_once(spark, trashed, output):
    original_mtime = get_sitemap_mtime(output, 2)

    rebuilt_df = publish.invalidate_on_save(spark, trashed, output)

    assert_same_rows(rebuilt_df.select("site_id", "n_urls", "n_changes"), [(1, 2, 1)])
    entry_counts_df = BuiltEntries(spark, output).read().groupBy("site_id").count()
    assert_same_rows(entry_counts_df, [(1, 2), (2, 3), (3, 3)])
    assert (
        paths(output, 1) == ["", "p1/"]
        and get_sitemap_mtime(output, 2) == original_mtime
    )

    files_after_rebuild = read_files(output)
    append_parquet_file(
        trashed, "save_events", [save(1, 1, 0, post_id=2, post_status="trash")]
    )
    assert publish.invalidate_on_save(spark, trashed, output).isEmpty()
    assert read_files(output) == files_after_rebuild


def test_saved_settings_apply_to_url_table_and_audits(spark, tmp_path, output):
    forms = [form(1, 1, 0, exclude_pages="2")]
    source = write_export(
        tmp_path / "source", sites=SITES[:1], posts=POSTS, settings_saves=forms
    )
    apply_settings_saves(spark, source, output)

    assert merge_url_table(spark, source, output=output).count() == 2
    assert (
        audits.permalink_migration_map(spark, source, output, "/%post_id%").count() == 1
    )
    audits.validate_entries(spark, source, output=output)
    assert Table(spark, f"{output}/valid_entries").read().count() == 2


def test_extension_change_or_upgrade_republishes_affected_sites(
    spark, tmp_path, output
):
    def make_feeds_extension(site_filter):
        return Installed("feeds", per_site(site_feed), site_filter)

    def add_lite_suffix(_content, _as_of):
        return Contribution(rewrite=lambda loc: concat(loc, lit("lite")))

    source = write_export(tmp_path / "source", sites=SITES, posts=POSTS)
    publish.write_sitemaps(
        spark, source, output=output, extensions=[make_feeds_extension("site_id <> 2")]
    )
    original_mtime = get_sitemap_mtime(output, 3)
    extensions = [
        make_feeds_extension("site_id = 3"),
        Installed("lite@2", add_lite_suffix, "site_id = 2"),
    ]
    job = publish.refresh_on_extension_change
    refresh = partial(job, spark, source, output, extensions=extensions)

    expected = [(1, "extensions_changed", 3, 0, 1), (2, "extensions_changed", 3, 2, 2)]
    assert_same_rows(refresh(), expected)
    assert get_sitemap_mtime(output, 3) == original_mtime
    assert refresh().isEmpty()
    entries_df = BuiltEntries(spark, output).read()
    assert [row.site_id for row in entries_df.where("section = 'extra'").collect()] == [
        3
    ]

    upgraded_df = refresh(layout=SitemapLayout(generator="next"))
    assert_same_rows(
        upgraded_df, [(n, "upgraded", 3 + (n == 3), 0, 0) for n in (1, 2, 3)]
    )
    assert [paths(output, n)[-1] for n in (1, 2, 3)] == ["p2/", "p2/lite", "feed/"]
    assert (
        b"<!-- Generator: next -->" in read_files(output)["www/s1.example/sitemap.xml"]
    )
