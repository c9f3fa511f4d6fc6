"""Compare the stored-sitemap jobs with reference implementations on the edge-case export."""

import gzip
from collections import defaultdict
from datetime import date
from itertools import groupby

import pytest

from tests.stored_by_hand import latest_lastmod, snapshots
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_export,
    to_records,
    site,
    write_export,
)
from waymark.defaults import AS_OF
from waymark.plans import stored
from waymark.sources.sitemaps import InvalidSitemapError, parse_folder, read_elements
from waymark.storage.tables import Table


@pytest.fixture(scope="module")
def tables(odd_export):
    return read_export(odd_export)


@pytest.fixture(scope="module")
def build(odd_export, tables):
    """Return the new build's entries as one snapshot per site."""
    snapshot_by_site = {site["site_id"]: defaultdict(list) for site in tables["sites"]}
    for entry in to_records(run_sql_definition(odd_export, "build_sitemap")):
        snapshot_by_site[entry["site_id"]][entry["loc"]].append((entry["lastmod"],))
    return snapshot_by_site


def test_parses_sitemaps_recursively_and_reports_bad_gzip(spark, tmp_path):
    document = b"<urlset><url><loc>a<!-- c -->b<x>nested</x>c</loc></url></urlset>"
    (tmp_path / "deep/er").mkdir(parents=True)
    (tmp_path / "deep/er/good.xml.gz").write_bytes(gzip.compress(document))
    # Simulate an uncompressed file with a .gz extension.
    (tmp_path / "bad.xml.gz").write_bytes(document)
    (tmp_path / "notes.txt").write_bytes(document)

    parsed = parse_folder(spark, str(tmp_path))

    assert [row.loc for row in parsed.urls.collect()] == ["abc"]
    assert sorted((row.problem or "")[:8] for row in parsed.files.collect()) == [
        "",
        "bad_gzip",
    ]


def test_file_too_large_to_buffer_is_still_fully_validated(spark, tmp_path):
    urls = "".join(f"<url><loc>{n}</loc></url>" for n in range(1, 60_001))
    (tmp_path / "whole.xml").write_text(f"<urlset>{urls}</urlset>")
    # Simulate a truncated file.
    (tmp_path / "cut.xml").write_text(f"<urlset>{urls}</urls")

    urls_df = parse_folder(spark, str(tmp_path)).urls.where("loc = STRING(url_no)")

    assert urls_df.groupBy("name").count().collect() == [("whole.xml", 60_000)]


def test_rejects_xml_external_entities(tmp_path):
    # Simulate an XXE attack that tries to read a local file.
    (tmp_path / "private").write_text("hidden")
    doctype = f'<!DOCTYPE u [<!ENTITY e SYSTEM "file://{tmp_path}/private">]>'
    with pytest.raises(InvalidSitemapError):
        read_elements(f"{doctype}<urlset><url><loc>&e;</loc></url></urlset>".encode())


def reference_url_table(snapshots_by_site):
    rows = []
    for site_id, site_snapshots in snapshots_by_site.items():
        for loc in set().union(*site_snapshots.values()):
            seen_dates = sorted(
                day for day, locs in site_snapshots.items() if loc in locs
            )
            lastmod = latest_lastmod(site_snapshots[seen_dates[-1]][loc])
            removed_on = min(
                (day for day in site_snapshots if day > seen_dates[-1]), default=None
            )
            rows.append(
                (
                    site_id,
                    loc,
                    seen_dates[0],
                    seen_dates[-1],
                    len(seen_dates),
                    lastmod,
                    removed_on,
                )
            )
    return rows


def test_merge_state_stays_bounded_across_snapshots(
    spark, tmp_path, output, monkeypatch
):
    def june(day):
        return date(2024, 6, day)

    file_metadata = {
        "file_id": 1,
        "site_id": 1,
        "stored_on": june(3),
        "file_name": "sitemap.xml",
    }
    body = "<urlset><url><loc>back</loc></url></urlset>"
    source = write_export(
        tmp_path / "source",
        sites=[site(1)],
        sitemap_files=[file_metadata | {"body": body}],
    )
    for day, locs in {
        1: "stays,back,once",
        2: "stays",
        3: "stays,back",
        4: "stays,back",
    }.items():
        entries_df = spark.range(1, 2).selectExpr(
            "id AS site_id",
            f"explode(split('{locs}', ',')) AS loc",
            "DATE(NULL) AS lastmod",
        )
        monkeypatch.setattr(stored, "build_entries", lambda *_: entries_df)
        merged_df = stored.merge_url_table(spark, source, june(day), output)

    assert_same_rows(
        merged_df.drop("site_id", "lastmod"),
        [
            ("stays", june(1), june(4), 4, None),
            ("back", june(1), june(4), 3, None),
            ("once", june(1), june(1), 1, june(2)),
        ],
    )
    assert (
        Table(spark, f"{output}/known_urls").read().where("size(seen_on) > 1").isEmpty()
    )
    with pytest.raises(ValueError, match="already been merged"):
        stored.merge_url_table(spark, source, june(2), output)


def test_only_valid_files_are_kept(spark, small_export, output):
    for _ in range(2):
        results = stored.invalidate_stored_files(spark, small_export, output).collect()
    valid_ids = {row.file_id for row in results if row.verdict == "valid"}
    files = read_export(small_export)["sitemap_files"]

    assert 0 < len(valid_ids) < len(files)
    assert_same_rows(
        Table(spark, f"{output}/valid_files").read(),
        [f for f in files if f["file_id"] in valid_ids],
    )
    assert_same_rows(
        Table(spark, f"{output}/withdrawn_files").read(),
        [row for row in results if row.file_id not in valid_ids],
    )


def test_limits_arrow_batch_size_for_large_bodies(spark, tmp_path, output, monkeypatch):
    def restore_with_size_check(batches, store):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_restore([batch], store)

    body = f"<urlset><url><loc>é</loc></url>{' ' * (1 << 20)}</urlset>"
    file = {
        "site_id": 1,
        "stored_on": AS_OF,
        "file_name": "sitemap.xml.gz",
        "body": body,
    }
    files = [file | {"file_id": n} for n in range(12)]
    source = write_export(tmp_path / "source", sitemap_files=files)
    original_restore = stored._restore_files
    monkeypatch.setattr(stored, "over_all_cores", lambda df: df.coalesce(1))
    monkeypatch.setattr(stored, "_restore_files", restore_with_size_check)

    urls_df = stored.read_sitemaps(spark, source, output)

    assert_same_rows(urls_df.select("file_id", "loc"), [(n, "é") for n in range(12)])
