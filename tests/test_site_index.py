"""File pruning and page skipping let a partial build scan little beyond its own sites' rows."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from waymark.plans.ingest import load_content
from waymark.sources import content as content_module
from waymark.sources.content import read_content
from waymark.sources.export import read_table
from waymark.storage.site_index import (
    ClusteringConfig,
    SiteIndex,
    partition_by_site_range,
)
from waymark.storage.tables import TableSet

N_SITES = 100_000
CHANGED_SITE_IDS = random.Random(0).sample(range(N_SITES), 200)


def ids(spark, site_ids):
    return spark.createDataFrame(pa.table({"site_id": pa.array(site_ids, pa.int64())}))


def ingest_posts(
    spark, output_dir: str, per_site: int, clustering: ClusteringConfig
) -> str:
    posts_df = spark.range(N_SITES * per_site).selectExpr(
        f"id % {N_SITES} AS site_id", "id AS post_id", "md5(STRING(id)) AS post_name"
    )
    table_set = TableSet(spark, output_dir)
    table_set.replace(
        {"posts": partition_by_site_range(posts_df, "post_id")},
        **clustering.write_options(),
    )
    return table_set.committed("posts")


def test_file_pruning_reads_under_5_percent_of_bytes_for_200_of_100k_sites(
    spark, output, monkeypatch
):
    version_path = ingest_posts(
        spark, output, per_site=2, clustering=ClusteringConfig(rows_per_file=48)
    )
    SiteIndex(spark, version_path).build()
    monkeypatch.setattr(content_module, "materialize", lambda df, _: df)

    posts_df = read_content(spark, output).for_sites(ids(spark, CHANGED_SITE_IDS)).posts

    sizes = {
        file.name: file.stat().st_size for file in Path(version_path).glob("*.parquet")
    }
    assert sum(sizes[Path(file).name] for file in posts_df.inputFiles()) < 0.05 * sum(
        sizes.values()
    )
    assert_same_rows(
        posts_df.select("site_id"), [(site_id,) for site_id in CHANGED_SITE_IDS] * 2
    )


def test_decodes_only_matching_parquet_pages_in_large_files(spark, output):
    ingest_posts(
        spark, output, per_site=10, clustering=ClusteringConfig(rows_per_page=100)
    )

    posts_df = read_table(spark, output, "posts", ids(spark, CHANGED_SITE_IDS)).select(
        "site_id", "post_name"
    )

    assert len(posts_df.collect()) == 10 * len(CHANGED_SITE_IDS)
    scan = posts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.05 * 10 * N_SITES


def test_skips_pages_when_site_filter_is_split_across_scans(spark, output):
    version_path = ingest_posts(
        spark, output, per_site=10, clustering=ClusteringConfig(rows_per_page=100)
    )
    SiteIndex(spark, version_path).build()
    changed_ids = random.Random(1).sample(range(N_SITES), 1_000)

    posts_df = read_table(spark, output, "posts", ids(spark, changed_ids * 2))

    assert sorted(row.site_id for row in posts_df.collect()) == sorted(changed_ids * 10)
    leaves = posts_df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [leaves.apply(n).metrics() for n in range(leaves.size())]
    assert len(scan_metrics) == 4
    assert (
        sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)
        < 0.12 * 10 * N_SITES
    )
    n_files = len(list(Path(version_path).glob("*.parquet")))
    assert sum(
        metrics.apply("numFiles").value() for metrics in scan_metrics
    ) < n_files + len(scan_metrics)


@pytest.fixture(scope="module")
def landed(spark, odd_export, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("landed"))
    load_content(spark, odd_export, landing_dir, ClusteringConfig(rows_per_file=100))
    return landing_dir
