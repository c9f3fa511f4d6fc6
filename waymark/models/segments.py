"""Cluster sites by size, content mix and activity."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from waymark.defaults import AS_OF
from waymark.functions.predicates import IS_ITEM, IS_PAGE, IS_REVISION, IS_VISIBLE
from waymark.functions.times import sql_date_literal
from waymark.models.fitting import save_model
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize, resolve_output_folder

_LOG_SCALED_FEATURES = ("n_items", "revision_ratio", "idle_days")


def segment_sites(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    n_segments: int = 5,
) -> DataFrame:
    """Cluster sites with k-means so that each `segment` can have its own rebuild schedule.

    The scaler and centroids are saved under `output/site_segments` as one pipeline, which can
    assign new sites from `build_site_profiles` output. Identical profiles yield a single cluster.
    """
    if n_segments < 2:
        raise ValueError("there must be at least two segments to choose from")
    profiles = build_site_profiles(read_table(spark, source, "posts"), as_of)
    matched = profiles.join(read_table(spark, source, "sites"), "site_id", "left_semi")
    profiles = materialize(matched, "profiles")
    n_clusters = profiles.drop("site_id").distinct().limit(n_segments).count()
    if not n_clusters:
        return profiles.withColumn("segment", lit(0))

    log_exprs = ", ".join(
        f"log1p({name}) AS log_{name}" for name in _LOG_SCALED_FEATURES
    )
    feature_columns = ["page_share", *(f"log_{name}" for name in _LOG_SCALED_FEATURES)]
    # KMeans does not support k=1; BisectingKMeans stops at one cluster if it cannot be split.
    clustering = (
        KMeans(k=n_clusters, seed=1, tol=1e-2)
        if n_clusters > 1
        else BisectingKMeans(k=2)
    )
    model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(inputCols=feature_columns, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            clustering.setPredictionCol("segment"),
        ]
    ).fit(profiles)
    mean_cost = model.stages[-1].summary.trainingCost / count("*")
    metrics = profiles.agg(expr("count(*) AS n_rows"), mean_cost.alias("loss"))
    save_model(model, metrics, f"{resolve_output_folder(spark, output)}/site_segments")
    return model.transform(profiles).select(*profiles.columns, "segment")


def build_site_profiles(posts: DataFrame, as_of: date) -> DataFrame:
    """Compute item count, page share, revisions per item and idle days per site.

    Sites with no visible item that has a modification date are excluded.
    """
    is_visible_item = f"{IS_ITEM} AND {IS_VISIBLE}"
    return (
        posts.groupBy("site_id")
        .agg(
            expr(f"count_if({is_visible_item}) AS n_items"),
            expr(f"count_if({is_visible_item} AND {IS_PAGE}) AS n_pages"),
            expr(f"count_if({IS_REVISION}) AS n_revisions"),
            expr(
                f"max(CAST(post_modified AS DATE)) FILTER (WHERE {is_visible_item}) AS lastmod"
            ),
        )
        .where("lastmod IS NOT NULL")
        .selectExpr(
            "site_id",
            "n_items",
            "n_pages / n_items AS page_share",
            "n_revisions / n_items AS revision_ratio",
            f"greatest(datediff({sql_date_literal(as_of)}, lastmod), 0) AS idle_days",
        )
    )
