from itertools import count

import pandas as pd
import pytest
from pyspark.sql.functions import concat, count_distinct, lit, pandas_udf

from tests.support import assert_same_rows, post, site, write_export
from waymark.extensions import hooks
from waymark.extensions.hooks import Contribution, PageSize, Url, per_item, per_site
from waymark.plans.build import extension_entries, rewrite_locs, run_extension_hooks
from waymark.storage.tables import Table


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    attachment_fields = {"post_type": "attachment", "post_status": "inherit"}
    return write_export(
        tmp_path_factory.mktemp("extended"),
        sites=[
            site(n, paged=True, inc_archives=False, blog_public=n < 4)
            for n in (1, 2, 3, 4)
        ],
        posts=[post(site_id, n) for site_id in (1, 2, 3, 4) for n in (1, 2, 3)]
        + [post(1, 4, post_status="draft")]
        + [
            post(1, 5, post_parent=1, **attachment_fields),
            post(1, 6, post_parent=4, **attachment_fields),
        ],
    )


def paths(entries_df, condition):
    return sorted(
        row.loc.removeprefix("https://")
        for row in entries_df.where(condition).collect()
    )


def test_hook_failure_is_isolated_to_its_site(spark, source, output):
    def shop(site):
        yield Url(
            f"{site['base']}/shop/",
            changefreq="7",
            priority="high" if site["site_id"] == 3 else 0.5,
        )
        yield PageSize("blog", 2)
        if site["site_id"] == 2:
            raise KeyError("no shop")

    entries_df = run_extension_hooks(
        spark, source, output=output, extensions=[per_site(shop)]
    )

    assert paths(entries_df, "section = 'extra' AND changefreq = 'weekly'") == [
        "s1.example/shop/"
    ]
    assert paths(entries_df, "page_no > 1") == ["s1.example/page/2/"]
    assert entries_df.where("site_id = 2").count() == 4
    failures = (
        Table(spark, f"{output}/extension_failures").read().orderBy("site_id").collect()
    )
    assert [row.site_id for row in failures] == [2, 3]
    assert "no shop" in failures[0].error


def test_later_extensions_take_precedence_and_rewrites_are_chained(spark, source):
    def make_extension(page_sizes, suffix):
        page_sizes_df = spark.createDataFrame(
            page_sizes,
            "site_id long, section string, entity_key string, posts_per_page int",
        )
        contribution = Contribution(
            page_sizes=page_sizes_df, rewrite=lambda loc: concat(loc, lit(suffix))
        )
        return lambda content, as_of: contribution

    first = make_extension([(1, "blog", None, 3), (2, "blog", "", 1)], "a/")
    second = make_extension([(1, "blog", None, 2), (2, "blog", None, 2)], "b/")
    entries_df = run_extension_hooks(spark, source, extensions=[first, second])

    assert paths(entries_df, "page_no > 1") == [
        "s1.example/page/2/",
        "s2.example/page/2/",
        "s2.example/page/3/",
    ]
    assert paths(entries_df, "site_id = 3 AND entity_key = '1'") == [
        "s3.example/p1/a/b/"
    ]


def test_bundled_extensions(spark, source):
    extra_paths = paths(run_extension_hooks(spark, source), "section = 'extra'")
    assert extra_paths == [
        "s1.example/attachment/p5/",
        *(f"s{n}.example/feed/" for n in (1, 2, 3)),
    ]


def test_rewrite_accepts_pandas_udf(spark, source):
    @pandas_udf("string")
    def to_mobile_host(locs: pd.Series) -> pd.Series:
        return locs.str.replace("://", "://m.").where(~locs.str.contains("p3"))

    entries_df = rewrite_locs(spark, source, rewrite=to_mobile_host).where(
        "site_id = 1"
    )
    assert dict(entries_df.select("loc", "rewritten").collect()) == {
        "https://s1.example/": False,
        "https://m.s1.example/p1/": True,
        "https://m.s1.example/p2/": True,
        "https://s1.example/p3/": False,
    }


def test_hook_output_is_streamed_in_batches():
    def infinite_hook(site):
        return (Url(f"{site['base']}/{n}") for n in count())

    batches = hooks.iter_hook_batches(
        infinite_hook, [{"site_id": 1, "base": "https://s1.example"}]
    )
    assert [len(next(batches)) for _ in range(3)] == [hooks.ROWS_PER_BATCH] * 3


def test_hook_failure_discards_rows_already_streamed(spark, source):
    def catalogue(site):
        yield from (Url(f"{site['base']}/item/{n}") for n in range(25_000))
        if site["site_id"] == 2:
            raise ConnectionError("lost the shop")

    entries_df = extension_entries(spark, source, extensions=[per_site(catalogue)])
    counts_df = entries_df.groupBy("site_id", "extension").agg(count_distinct("loc"))
    assert_same_rows(counts_df, [(1, "catalogue", 25_000), (3, "catalogue", 25_000)])


def test_per_item_hook_runs_for_each_listed_item(spark, source):
    def print_version(item):
        yield Url(f"{item['loc']}print/")

    entries_df = run_extension_hooks(
        spark, source, extensions=[per_item(print_version)]
    )
    extra_paths = paths(entries_df, "section = 'extra' AND site_id IN (1, 4)")
    assert extra_paths == [f"s1.example/p{n}/print/" for n in (1, 2, 3)]


def test_hook_runs_as_sql_udtf(spark):
    spark.udtf.register(
        "about", hooks.make_hook_udtf(lambda row: [Url(f"{row['base']}/about/")])
    )
    entries_df = spark.sql(
        "SELECT site_id, loc FROM about(TABLE(SELECT 7L site_id, 'x' base))"
    )
    assert entries_df.collect() == [(7, "x/about/")]
