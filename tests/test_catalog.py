"""Tests for catalog content tables, which are bucketed by their join keys."""

import re

import pytest
from pyspark.errors import PySparkException
from waymark.plans.ingest import load_catalog
from waymark.plans.sections import tag_entries
from waymark.sources.catalog import Catalog
from waymark.sources.content import read_content
from waymark.sources.export import read_table


@pytest.fixture(scope="module")
def source(cluster_like, odd_export, tmp_path_factory):
    load_catalog(
        cluster_like, odd_export, str(tmp_path_factory.mktemp("catalog")), "network"
    )
    return "catalog:network"


def find_join_subplan(df, *tables: str) -> str:
    """Return the smallest subtree of the physical plan that scans all the given tables."""

    def scans_all_tables(node) -> bool:
        return all(
            re.search(rf"network\.{table}_[0-9a-f]{{32}}", str(node))
            for table in tables
        )

    def find_smallest_subtree(node):
        children = map(node.children().apply, range(node.children().size()))
        return next(
            map(find_smallest_subtree, filter(scans_all_tables, children)), node
        )

    return str(
        find_smallest_subtree(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def test_catalog_load_is_atomic_and_readers_keep_their_snapshot(spark, output):
    def load(home_expr: str, slug_expr: str) -> None:
        df = spark.range(1).selectExpr(
            "id site_id", "id term_id", f"{home_expr} home", f"{slug_expr} slug"
        )
        Catalog(spark, "editions").load(
            {"sites": df.drop("slug"), "terms": df}, output, 2
        )

    load("'first'", "'first'")
    first_snapshot = read_content(spark, "catalog:editions")
    assert first_snapshot.sites.first().home == "first"
    with pytest.raises(PySparkException, match="stopped"):
        load("'second'", "STRING(raise_error('stopped'))")
    assert read_table(spark, "catalog:editions", "sites").first().home == "first"

    load("'third'", "'third'")
    assert read_table(spark, "catalog:editions", "terms").first().slug == "third"
    assert first_snapshot.terms.first().slug == "first"


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database"):
        Catalog(spark, "a; SELECT 1")
