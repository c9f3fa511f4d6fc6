"""Each model is evaluated on data after its cutoff, which must not leak into training."""

from collections import Counter
from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql_definition, post, to_records, site, sql, write_export
from waymark.models.fitting import load_model
from waymark.models.item_change import learn_item_change
from waymark.models.listing_rate import learn_listing_rate
from waymark.models.segments import segment_sites
from waymark.models.site_changes import forecast_site_changes
from waymark.models.url_priority import learn_url_priority
from waymark.storage.tables import Table

CUTOFF = date(2024, 3, 31)
QUARTER_END = date(2024, 6, 30)
CRAWL_CUTOFF, WEEK_START = (
    datetime(2024, 6, day, tzinfo=timezone.utc) for day in (21, 24)
)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def poisson_deviance(count: pd.Series, expected) -> float:
    return (
        2 * (count * np.log(count.clip(lower=1) / expected) - count + expected).mean()
    )


def values_by_key(result: pd.DataFrame, position: int) -> dict:
    """Map each row's key (all but the last two columns) to its label (-2) or prediction (-1)."""
    return {
        row[:-2]: row[position] for row in result.itertuples(index=False, name=None)
    }


def read_quality_metrics(spark, model_dir):
    return Table(spark, f"{model_dir}/quality").read().first()


def test_item_change(spark, medium_export, output):
    result = learn_item_change(spark, medium_export, output).toPandas()

    revisions = to_records(run_sql_definition(medium_export, "all_revisions"))
    revised_keys = {
        (rev["site_id"], rev["post_id"])
        for rev in revisions
        if CUTOFF < (rev["revised_on"] or CUTOFF) <= QUARTER_END
    }
    assert values_by_key(result, -2) == {
        (item["site_id"], item["post_id"]): (item["site_id"], item["post_id"])
        in revised_keys
        for item in to_records(run_sql_definition(medium_export, "all_items"))
        if item["visible"] and (item["published_on"] or date.max) <= CUTOFF
    }
    brier_score = ((result.revised - result.chance) ** 2).mean()
    assert auc(result.revised, result.chance) >= 0.8
    assert brier_score <= 0.85 * result.revised.var(ddof=0)

    metrics = read_quality_metrics(spark, f"{output}/item_change")
    assert metrics.auc == pytest.approx(auc(result.revised, result.chance), abs=1e-3)
    assert metrics.loss == pytest.approx(brier_score)
    assert metrics.baseline_loss == pytest.approx(result.revised.var(ddof=0))
    assert load_model(spark, f"{output}/item_change").stages[-1].numFeatures > 0


def test_listing_rate(spark, medium_export, output):
    result = learn_listing_rate(spark, medium_export, output).toPandas()

    links = [
        tuple(row.values())
        for row in to_records(run_sql_definition(medium_export, "term_posts"))
    ]
    new_post_counts = Counter(
        link[:3] for link in links if CUTOFF < (link[4] or CUTOFF) <= QUARTER_END
    )
    assert values_by_key(result, -2) == {
        link[:3]: new_post_counts[link[:3]]
        for link in links
        if (link[4] or date.max) <= CUTOFF
    }
    loss, baseline_loss = (
        poisson_deviance(result.new_posts, pred)
        for pred in (result.expected_posts, result.new_posts.mean())
    )
    assert loss <= 0.85 * baseline_loss

    metrics = read_quality_metrics(spark, f"{output}/listing_rate")
    assert (metrics.loss, metrics.baseline_loss) == pytest.approx((loss, baseline_loss))


def without_later_posts(tables):
    training_posts = (
        row
        for row in tables["posts"]
        if row["post_date"] and row["post_date"].date() <= CUTOFF
    )
    return {
        "posts": [row | {"post_modified": None} for row in training_posts],
        "term_taxonomy": [row | {"term_count": 0} for row in tables["term_taxonomy"]],
    }


def without_later_requests(tables):
    return {
        "crawl_requests": [
            row for row in tables["crawl_requests"] if row["ts"] < CRAWL_CUTOFF
        ]
    }


def without_later_saves(tables):
    return {
        "save_events": [row for row in tables["save_events"] if row["ts"] < WEEK_START]
    }


def test_forecasts_network_without_history(spark, tmp_path):
    source = write_export(tmp_path, sites=[site(1), site(2)])
    forecast = forecast_site_changes(spark, source).toPandas()
    assert list(forecast.actual_changes) == [0, 0]
    assert forecast.expected_changes.between(0, 1, inclusive="neither").all()


def test_segments(spark, medium_export, output):
    segments_df = segment_sites(spark, medium_export, output=output)
    result = segments_df.toPandas().set_index("site_id").sort_index()

    posts = sql(medium_export, "FROM posts SEMI JOIN sites USING (site_id)").to_pandas()
    is_revision = posts.post_type == "revision"
    items = posts[
        ~is_revision & (posts.post_status == "publish") & (posts.post_password == "")
    ]
    by_site = items.groupby("site_id")
    expected = pd.DataFrame(
        {
            "n_items": by_site.size(),
            "page_share": (items.post_type == "page").groupby(items.site_id).mean(),
            "revision_ratio": is_revision.groupby(posts.site_id).sum() / by_site.size(),
            "idle_days": (
                pd.Timestamp(QUARTER_END) - by_site.post_modified.max().dt.floor("D")
            ).dt.days.clip(0),
        }
    ).dropna()
    pd.testing.assert_frame_equal(
        result.drop(columns="segment"), expected, check_dtype=False
    )

    features = np.log1p(expected).assign(page_share=expected.page_share)
    features = (features - features.mean()) / features.std()
    inertia = (
        ((features - features.groupby(result.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(result.segment) == set(range(5))
    assert inertia <= 0.55 * (features**2).to_numpy().sum()

    predictions_df = load_model(spark, f"{output}/site_segments").transform(
        segments_df.withColumnRenamed("segment", "was")
    )
    assert predictions_df.where("segment <> was").isEmpty()


@pytest.mark.parametrize(
    ("sizes", "n_segments"), [([], 0), ([1, 1], 1), ([1, 1, 2, 3], 3)]
)
def test_fewer_distinct_feature_vectors_than_segments(
    spark, tmp_path, output, sizes, n_segments
):
    posts = [
        post(site_id, n) for site_id, size in enumerate(sizes) for n in range(size)
    ]
    source = write_export(tmp_path, sites=[*map(site, range(5))], posts=posts)
    rows = segment_sites(spark, source, output=output).collect()
    if sizes:
        centroids = (
            load_model(spark, f"{output}/site_segments").stages[-1].clusterCenters()
        )
        assert len(centroids) == n_segments
    assert len(rows) == len(sizes)
    assert len({row.segment for row in rows}) == n_segments
    assert len({(row.n_items, row.segment) for row in rows}) == n_segments
