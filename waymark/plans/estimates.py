"""Approximate aggregations that use sketches where an exact result would need a large shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from waymark.functions.predicates import IS_CHANGE
from waymark.functions.times import utc_date
from waymark.operators.requests import ADDRESS, addressed
from waymark.operators.revisions import select_revisions
from waymark.operators.timeline import latest_before
from waymark.operators.visibility import ITEM_KEY, filter_visible_items
from waymark.sources.export import read_table
from waymark.storage.scratch import resolve_output_folder
from waymark.storage.tables import Table

# 2^15 registers: at most 32 KB per sketch, with a standard error of about 0.6 percent.
SKETCH_BITS = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
_PERCENTILES = (25, 50, 90, 99)


def approx_changed_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct sites and items changed per day, and items per rolling 7-day window.

    `output/daily_changes` stores two HyperLogLog sketches per day, so `estimate_changes_between`
    can query any date range without the raw events. Each run merges into the stored sketches, which
    preserves history beyond the event log's retention period.
    """
    sketches = (
        read_table(spark, source, "save_events")
        .where(IS_CHANGE)
        .groupBy(utc_date("ts").alias("on_day"))
        .agg(
            hll_sketch_agg("site_id", SKETCH_BITS).alias("sites"),
            hll_sketch_agg(xxhash64(*ITEM_KEY), SKETCH_BITS).alias("items"),
        )
    )
    table = Table(spark, f"{resolve_output_folder(spark, output)}/daily_changes")
    if table.exists():
        union_aggs = (hll_union_agg(name).alias(name) for name in ("sites", "items"))
        sketches = sketches.unionByName(table.read()).groupBy("on_day").agg(*union_aggs)
    daily_sketches = table.replace(sketches)
    weekly_estimates = (
        daily_sketches.selectExpr(
            "explode(sequence(on_day, date_add(on_day, 6))) AS on_day", "items"
        )
        .groupBy("on_day")
        .agg(expr("hll_sketch_estimate(hll_union_agg(items)) AS items_week"))
    )
    return daily_sketches.join(weekly_estimates, "on_day").selectExpr(
        "on_day",
        "hll_sketch_estimate(sites) AS sites_day",
        "hll_sketch_estimate(items) AS items_day",
        "items_week",
    )


def estimate_changes_between(
    daily_changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct sites and items changed from `start_date` to `end_date`, inclusive."""
    return daily_changes.where(col("on_day").between(start_date, end_date)).selectExpr(
        "hll_sketch_estimate(hll_union_agg(sites, true)) AS n_sites",
        "hll_sketch_estimate(hll_union_agg(items, true)) AS n_items",
    )


def approx_revision_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of days between edits per post type, to assess changefreq thresholds."""
    posts = read_table(spark, source, "posts")
    # Site timestamps have no time zone. Treat them as UTC so DST does not distort the gaps.
    utc_ts_sql = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', revised_at))"
    edits = (
        select_revisions(posts).selectExpr(*ITEM_KEY, f"{utc_ts_sql} AS ts").distinct()
    )
    gaps = (
        latest_before(edits, ITEM_KEY, {"previous": "ts"})
        .where("previous IS NOT NULL")
        .join(filter_visible_items(posts), ITEM_KEY)
        .selectExpr(
            "post_type", "(unix_micros(ts) - unix_micros(previous)) / 86400e6 AS gap"
        )
    )
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        gaps.groupBy("post_type")
        .agg(
            expr("count(*) AS n_gaps"),
            percentile_approx("gap", quantiles, PERCENTILE_ACCURACY).alias("found"),
        )
        .selectExpr(
            "post_type",
            "n_gaps",
            *(
                f"found[{index}] AS p{percentile}"
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_hot_urls(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find the URLs that receive at least `min_share` of all crawler requests.

    A frequent-items sketch produces a bounded candidate set with no false negatives. Only the
    candidates are then counted, so the long tail of URLs is never shuffled.
    """
    if not 0.0002 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0002 and 1")
    requests = addressed(read_table(spark, source, "crawl_requests")).select(
        *ADDRESS, xxhash64(*ADDRESS).alias("address")
    )
    n_total = requests.count()
    # The sketch returns at most 2 / min_share hashes, so never more than 10,000.
    candidates = requests.freqItems(["address"], min_share / 2).selectExpr(
        "explode(address_freqItems) AS address"
    )
    return (
        requests.join(broadcast(candidates), "address", "left_semi")
        .groupBy(ADDRESS)
        .agg(expr("count(*) AS est_requests"), expr(f"{n_total}L AS n_total"))
        .where(col("est_requests") >= min_share * n_total)
    )
