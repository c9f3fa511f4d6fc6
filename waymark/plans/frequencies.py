"""Jobs that compute, project, backfill and backtest change-frequency labels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit

from waymark.defaults import AS_OF, QUARTER_CUTOFF
from waymark.functions import frequency
from waymark.functions.times import month_ends, subtract_year
from waymark.operators.entries import item_entries, listing_entries
from waymark.operators.joins import union_all
from waymark.operators.listings import (
    LISTING_SECTIONS,
    select_eligible_listings,
    with_posting_rate,
)
from waymark.operators.pages import SitePages
from waymark.operators.permalinks import with_permalinks
from waymark.operators.revisions import (
    count_edit_days,
    revision_cadence,
    with_cadence,
    with_edit_days,
)
from waymark.operators.visibility import (
    ITEM_KEY,
    select_listed_items,
    filter_visible_items,
)
from waymark.sources.content import read_content
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table


def change_frequency(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the change interval in days and its label for every listed item and listing."""
    content = read_content(spark, source)
    pages = SitePages(content)
    entries = union_all(
        [
            item_entries(content, as_of, pages=pages),
            listing_entries(content, as_of, pages=pages),
        ]
    )
    return entries.select(
        "site_id", "section", "entity_key", "loc", "interval_days", "changefreq"
    )


def frequency_aging(
    spark: SparkSession, source: str, as_of: date = AS_OF, days_ahead: int = 30
) -> DataFrame:
    """Find entries that will need a rebuild because their label changes even without an edit.

    Edit and posting history is aggregated once and reused for the current and future dates.
    """
    if days_ahead < 0:
        raise ValueError("days_ahead cannot be negative")
    future_date = as_of + timedelta(days=days_ahead)
    content = read_content(spark, source)
    pages = SitePages(content)
    items = (
        revision_cadence(select_listed_items(content), content.posts, as_of)
        .transform(with_permalinks, pages.paths)
        .selectExpr(
            "*",
            "CAST(post_id AS STRING) AS entity_key",
            "interval_days AS interval_now",
        )
        .transform(with_cadence, future_date)
    )
    listings = (
        select_eligible_listings(content, as_of, LISTING_SECTIONS, pages)
        .selectExpr("*", "interval_days AS interval_now")
        .transform(with_posting_rate, future_date)
    )
    entry_columns = ["site_id", "section", "entity_key", "loc"]
    intervals = union_all(
        df.select(*entry_columns, "interval_now", "interval_days")
        for df in (items, listings)
    )
    # Most entries keep an interval of 0, so only label those whose interval changes.
    changed_intervals = materialize(
        intervals.where("NOT interval_now <=> interval_days"), "moving"
    )
    return changed_intervals.select(
        *entry_columns,
        frequency.change_frequency(col("interval_now")).alias("changefreq_now"),
        frequency.change_frequency(col("interval_days")).alias("changefreq_later"),
    ).where("NOT changefreq_now <=> changefreq_later")


def backfill_item_frequencies(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    months: int = 6,
    reprocess_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill point-in-time item labels for past month ends and return the counts per label.

    Labels are written to the `output/item_frequencies` table, with separate files and a separate
    commit for each date. Dates already in the table are skipped, so an interrupted run can be
    resumed. Dates in `reprocess_dates` are overwritten.
    """
    if months < 1:
        raise ValueError("a backfill needs at least one month")
    table = Table(
        spark, f"{resolve_output_folder(spark, output)}/item_frequencies", key=["as_of"]
    )
    dates = sorted({*month_ends(as_of, months), *reprocess_dates})
    completed_dates = (
        table.read(if_absent={"as_of": "date"}).agg(collect_set("as_of")).first()[0]
    )

    if pending_dates := [
        day for day in dates if day in reprocess_dates or day not in completed_dates
    ]:
        posts = read_table(spark, source, "posts")
        items = with_edit_days(
            filter_visible_items(posts), posts, after=subtract_year(pending_dates[0])
        )
        history = materialize(
            items.select(*ITEM_KEY, "published_on", "edit_days"), "history"
        )
        for day in pending_dates:
            date_key = spark.range(1).select(lit(day).alias("as_of"))
            table.upsert(
                _label_items_as_of(history, day).drop("edit_days"), clear=date_key
            )
    return (
        table.read()
        .where(col("as_of").isin(dates))
        .groupBy("as_of", "site_id", "changefreq")
        .agg(expr("count(*) AS n_items"))
    )


def frequency_calibration(
    spark: SparkSession, source: str, as_of: date = AS_OF, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Backtest the frequency rule by comparing its labels as of `cutoff` with subsequent edits."""
    posts = read_table(spark, source, "posts")
    history = with_edit_days(
        filter_visible_items(posts), posts, after=subtract_year(cutoff)
    )
    return (
        _label_items_as_of(history, cutoff)
        .withColumn("later_days", count_edit_days(cutoff, until=as_of, touch_ups=True))
        .groupBy("post_type", "changefreq")
        .agg(
            expr("count(*) AS n_items"),
            expr("count_if(later_days > 0) AS n_revised"),
            expr("avg(later_days) AS mean_later_days"),
        )
    )


def _label_items_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Label the items published by `as_of`, using only the edits known on that date."""
    published_items = history.withColumn("as_of", lit(as_of)).where(
        "published_on <= as_of"
    )
    return with_cadence(published_items, as_of, hindsight=False)
