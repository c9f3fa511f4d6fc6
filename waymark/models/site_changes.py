"""Forecast the number of sitemap-invalidating changes per site in the next week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.functions.predicates import IS_CHANGE
from waymark.functions.times import sql_date_literal, utc_date, utc_hour
from waymark.models.fitting import RegressionSpec
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize, resolve_output_folder

LOOKBACK_DAYS = 14

# Save events are bursty, so active hours are a better predictor than the raw save count.
SITE_CHANGES_SPEC = RegressionSpec(
    family="poisson",
    outcome="actual_changes",
    prediction="expected_changes",
    features={
        "log_hours": "log1p(active_hours)",
        "log_saves": "log1p(saves)",
        "log_changes": "log1p(changes)",
        "was_quiet": "saves = 0",
    },
)


def forecast_site_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_day: date = date(2024, 6, 24),
) -> DataFrame:
    """Forecast each site's changes in the week from `first_day` (UTC), to plan rebuild capacity.

    Training labels come from the preceding week. `actual_changes` is the observed count.
    The model and its metrics are saved under `output/site_changes`.
    """
    sites = read_table(spark, source, "sites").select("site_id")
    hourly_activity = materialize(
        read_table(spark, source, "save_events")
        .selectExpr("event_id", "site_id", "ts", f"{IS_CHANGE} AS is_change")
        .distinct()
        .groupBy("site_id", utc_date("ts").alias("day"), utc_hour("ts").alias("hour"))
        .agg(expr("count(*) AS saves"), expr("count_if(is_change) AS changes")),
        "activity",
    )
    scored = SITE_CHANGES_SPEC.learn(
        past=build_site_examples(
            sites, hourly_activity, first_day - timedelta(weeks=1)
        ),
        present=build_site_examples(sites, hourly_activity, first_day),
        folder=f"{resolve_output_folder(spark, output)}/site_changes",
    )
    return scored.select("site_id", "actual_changes", "expected_changes")


def build_site_examples(
    sites: DataFrame, hourly_activity: DataFrame, first_day: date
) -> DataFrame:
    """Build per-site activity features from the lookback window before `first_day`.

    The label is the number of changes in the week starting on `first_day`.
    """
    offset = f"datediff(day, {sql_date_literal(first_day)})"
    lookback_filter = f"FILTER (WHERE {offset} BETWEEN -{LOOKBACK_DAYS} AND -1)"
    site_activity = hourly_activity.groupBy("site_id").agg(
        expr(f"count(*) {lookback_filter} AS active_hours"),
        expr(f"sum(saves) {lookback_filter} AS saves"),
        expr(f"sum(changes) {lookback_filter} AS changes"),
        expr(f"sum(changes) FILTER (WHERE {offset} BETWEEN 0 AND 6) AS actual_changes"),
    )
    return sites.join(site_activity, "site_id", "left").fillna(0)
