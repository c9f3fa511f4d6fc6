import gzip
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.support import (
    append_parquet_file,
    read_published_urls,
    assert_same_rows,
    at,
    read_files,
    post,
    save,
    site,
    write_export,
)
from waymark.operators.documents import SitemapLayout
from waymark.plans import publish
from waymark.plans.build import build_sitemap
from waymark.sources.content import read_content
from waymark.storage.tables import Table

SMALL_FILE_LAYOUT = SitemapLayout(urls_per_file=2)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    sites = [
        site(1, inc_archives=False),
        site(
            2,
            inc_archives=False,
            home="https://net.example/blog/",
            subdomain_install=False,
        ),
        site(3, blog_public=False),
        site(4, home="https://net.example/../../escape", subdomain_install=False),
        site(5, home="https://same.example"),
        site(6, home="http://SAME.example/"),
    ]
    posts = [post(1, n, f"2024-06-0{n}") for n in range(1, 5)] + [
        post(n, 1) for n in range(2, 7)
    ]
    return write_export(tmp_path_factory.mktemp("publish"), sites=sites, posts=posts)


def texts(path: Path, tag: str) -> list[str]:
    return [
        element.text for element in ElementTree.parse(path).iterfind(f".//{{*}}{tag}")
    ]


def test_publishes_sitemaps_index_and_gzip_copies(spark, source, output, tmp_path):
    manifest_df = publish.publish_sitemaps(
        spark, source, output=output, layout=SMALL_FILE_LAYOUT
    )

    files = read_files(f"{output}/www")
    xml_names = sorted(name for name in files if not name.endswith(".gz"))
    assert xml_names == [
        "blog/sitemap.xml",
        *(f"s1.example/sitemap{suffix}.xml" for suffix in ("-1", "-2", "-3", "")),
        "s3.example/sitemap.xml",
    ]
    assert len(files) == 2 * len(xml_names)
    for name in xml_names:
        assert files[f"{name}.gz"] == gzip.compress(files[name], 9, mtime=0)

    index_path = Path(output, "www/s1.example/sitemap.xml")
    assert texts(index_path, "loc") == [
        f"https://s1.example/sitemap-{n}.xml" for n in (1, 2, 3)
    ]
    assert texts(index_path, "lastmod") == ["2024-06-04", "2024-06-03", "2024-06-04"]
    assert_same_rows(
        manifest_df.select("site_id", "status", "n_urls"),
        [
            (1, "published", 5),
            (2, "published", 2),
            (3, "published", 0),
            (4, "bad_home", None),
        ]
        + [(5, "shared_folder", None), (6, "shared_folder", None)],
    )
    written_df = Table(spark, f"{output}/manifest").read()
    assert_same_rows(written_df.select(manifest_df.columns), manifest_df)
    assert dict(written_df.select("site_id", "reason").dropna().collect()) == {
        4: "unsafe_segment",
        5: "folder_of_2_sites",
        6: "folder_of_2_sites",
    }
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_failed_publish_exposes_no_index_or_staged_files_and_rerun_recovers(
    spark, source, tmp_path
):
    baseline_dir, failed_dir = (str(tmp_path / name) for name in ("whole", "stopped"))
    publish.publish_sitemaps(
        spark, source, output=baseline_dir, layout=SMALL_FILE_LAYOUT
    )
    expected_files = read_files(f"{baseline_dir}/www")

    blocking_dir = Path(failed_dir, "www/s1.example/sitemap-2.xml")
    blocking_dir.mkdir(parents=True)
    with pytest.raises(Exception, match="sitemap-2.xml"):
        publish.publish_sitemaps(
            spark, source, output=failed_dir, layout=SMALL_FILE_LAYOUT
        )
    assert read_files(f"{failed_dir}/www.drafts")
    assert read_files(f"{failed_dir}/www").keys() <= expected_files.keys() - {
        "s1.example/sitemap.xml"
    }
    assert not Table(spark, f"{failed_dir}/manifest").exists()

    blocking_dir.rmdir()
    blocking_dir.with_name("sitemap-3.xml").write_text("<urlset/>")
    publish.publish_sitemaps(spark, source, output=failed_dir, layout=SMALL_FILE_LAYOUT)
    assert read_files(f"{failed_dir}/www") == expected_files
    assert not read_files(f"{failed_dir}/www.drafts")


def test_empties_stale_shards_when_shard_count_shrinks(spark, source, output):
    site_dir = Path(output, "www/s1.example")

    def publish_and_count_urls(layout):
        publish.publish_split_sitemaps(spark, source, output=output, layout=layout)
        return [len(texts(site_dir / f"sitemap-{n}.xml", "loc")) for n in (1, 2, 3)]

    assert publish_and_count_urls(SMALL_FILE_LAYOUT) == [2, 2, 1]
    assert publish_and_count_urls(SitemapLayout(urls_per_file=3)) == [3, 2, 0]
    assert len(texts(site_dir / "sitemap.xml", "sitemap")) == 2
    assert publish_and_count_urls(SitemapLayout()) == [0, 0, 0]
    assert len(texts(site_dir / "sitemap.xml", "url")) == 5
    assert b"<loc>" not in gzip.decompress((site_dir / "sitemap-1.xml.gz").read_bytes())


def test_robots_lines_publish_only_missing_sitemaps(spark, source, output):
    existing_path = Path(output, "www/blog/sitemap.xml")
    existing_path.parent.mkdir(parents=True)
    existing_path.write_text("<urlset/>")

    lines_df = publish.robots_sitemap_lines(spark, source, output=output)

    assert dict(lines_df.collect()) == {
        1: "Sitemap: https://s1.example/sitemap.xml.gz",
        2: "Sitemap: https://net.example/blog/sitemap.xml",
    }
    files = read_files(f"{output}/www")
    assert sorted(files) == [
        "blog/sitemap.xml",
        "s1.example/sitemap.xml",
        "s1.example/sitemap.xml.gz",
    ]
    assert files["blog/sitemap.xml"] == b"<urlset/>"


def test_only_requested_sites_are_built(spark, tmp_path, output):
    source = write_export(
        tmp_path / "source", sites=[site(1), site(2)], posts=[post(1, 1), post(2, 1)]
    )
    sitemap_request = {
        "request_id": 1,
        "ts": at(0),
        "host": "S2.example",
        "uri": "/sitemap.xml",
    }
    unmatched_request = sitemap_request | {
        "request_id": 2,
        "host": "s1.example",
        "uri": "/sitemap.xml?x",
    }
    append_parquet_file(source, "crawl_requests", [sitemap_request, unmatched_request])

    outcomes_df = publish.rebuild_on_request(spark, source, output=output)

    assert outcomes_df.select("request_id", "site_id", "outcome").collect() == [
        (1, 2, "first_build")
    ]
    assert sorted(read_files(f"{output}/www")) == [
        "s2.example/sitemap.xml",
        "s2.example/sitemap.xml.gz",
    ]


def test_clears_old_sitemaps_of_removed_moved_or_rejected_sites(
    spark, tmp_path, output
):
    def export_and_publish(name, sites):
        source = write_export(
            tmp_path / name, sites=sites, posts=[post(n, 1) for n in range(1, 6)]
        )
        publish.publish_sitemaps(spark, source, output=output, layout=SMALL_FILE_LAYOUT)

    export_and_publish("before", [site(1), site(2), site(3), site(4)])
    moved_site = site(2, home="https://s4.example")
    conflicting_site = site(5, home="https://s3.example")
    export_and_publish("after", [moved_site, site(3), conflicting_site])

    assert [
        len(read_published_urls(output, f"s{n}.example")) for n in (1, 2, 3, 4)
    ] == [0, 0, 0, 5]
    assert b"<loc>" not in b"".join(read_files(f"{output}/www/s1.example").values())


def test_rejects_urls_per_file_above_protocol_limit():
    with pytest.raises(ValueError, match="50000"):
        SitemapLayout(urls_per_file=50_001)


def test_republish_rewrites_only_changed_files(spark, source, output):
    publish.publish_sitemaps(spark, source, output=output, layout=SMALL_FILE_LAYOUT)
    root = Path(output, "www")
    expected_files = read_files(root)
    inodes = {name: (root / name).stat().st_ino for name in expected_files}
    # Simulate corruption by modifying one file and truncating another.
    modified = "s1.example/sitemap-1.xml"
    truncated = "s1.example/sitemap-2.xml"
    (root / modified).write_bytes(expected_files[modified].replace(b"/p1/", b"/p9/"))
    (root / f"{truncated}.gz").write_bytes(expected_files[f"{truncated}.gz"][:-9])

    publish.publish_sitemaps(spark, source, output=output, layout=SMALL_FILE_LAYOUT)

    assert read_files(root) == expected_files
    rewritten = {
        name for name in expected_files if (root / name).stat().st_ino != inodes[name]
    }
    assert rewritten == {modified, f"{modified}.gz", truncated, f"{truncated}.gz"}


def test_selecting_few_sites_from_large_log_avoids_content_shuffle(
    spark, source, tmp_path, plan_of
):
    session = spark.newSession()
    log_path = str(tmp_path / "log")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    session.range(100_000).selectExpr(
        "id AS site_id", "id = 2 AS fetched"
    ).write.parquet(log_path)

    filtered_content = read_content(session, source).for_sites(
        session.read.parquet(log_path).where("fetched")
    )

    assert "hashpartitioning" not in plan_of(filtered_content.postmeta)
    assert_same_rows(filtered_content.posts.select("site_id", "post_id"), [(2, 1)])
