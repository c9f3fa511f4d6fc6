"""Estimate how often items are edited from their revision history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from waymark.functions.frequency import change_frequency
from waymark.functions.predicates import IS_REVISION
from waymark.functions.times import sql_date_literal, subtract_year
from waymark.operators.joins import join_lookup
from waymark.operators.visibility import ITEM_KEY

# Edits within this many days of publication count as minor and do not predict later changes.
MINOR_EDIT_WINDOW_DAYS = 2


def select_revisions(posts: DataFrame, after: date | None = None) -> DataFrame:
    """Return dated revisions, later than `after` if given, keyed by the parent item's `post_id`."""
    revisions = posts.where(f"{IS_REVISION} AND post_date IS NOT NULL")
    if after is not None:
        revisions = revisions.where(
            f"post_date >= CAST(date_add({sql_date_literal(after)}, 1) AS TIMESTAMP_NTZ)"
        )
    return revisions.selectExpr(
        "site_id",
        "post_parent AS post_id",
        "post_id AS revision_id",
        "post_date AS revised_at",
        "CAST(post_date AS DATE) AS revised_on",
    )


def is_major_edit(date_col: str) -> str:
    """Return a SQL predicate for whether `date_col` falls after the item's minor edit window."""
    return f"datediff({date_col}, published_on) > {MINOR_EDIT_WINDOW_DAYS}"


def recent_revisions(items: DataFrame, posts: DataFrame, as_of: date) -> DataFrame:
    """Join each item to its major edits since a year before `as_of`, with nulls if it has none.

    Revisions are skewed toward a few items. A hot key can be salted in an inner join, but not on
    the right side of a left join, so unedited items are computed separately and unioned in.
    """
    items = items.select(*ITEM_KEY, "published_on")
    recent = select_revisions(posts, after=subtract_year(as_of))
    edits = join_lookup(recent, items, ITEM_KEY, ["revision_id"]).where(
        is_major_edit("revised_on")
    )
    latest = recent.groupBy(ITEM_KEY).agg(expr("max(revised_on) AS latest"))
    unedited = items.join(latest, ITEM_KEY, "left").where(
        f"({is_major_edit('latest')}) IS NOT TRUE"
    )
    return edits.select(*ITEM_KEY, "revision_id", "revised_on").unionByName(
        unedited.select(ITEM_KEY), allowMissingColumns=True
    )


def with_edit_days(
    items: DataFrame, posts: DataFrame, after: date | None = None
) -> DataFrame:
    """Add `edit_days`, the distinct dates of each item's revisions.

    Revisions are reduced to distinct dates before the shuffle, so the array size is bounded by the
    number of days rather than the number of revisions.
    """
    edit_days = (
        select_revisions(posts, after)
        .groupBy(ITEM_KEY)
        .agg(expr("collect_set(revised_on) AS edit_days"))
    )
    return items.join(edit_days, ITEM_KEY, "left").withColumn(
        "edit_days", expr("coalesce(edit_days, array())")
    )


def count_edit_days(
    after: date, until: date | None = None, touch_ups: bool = False
) -> Column:
    """Count the `edit_days` later than `after` and, if given, on or before `until`."""
    conditions = [f"d > {sql_date_literal(after)}"]
    if until is not None:
        conditions.append(f"d <= {sql_date_literal(until)}")
    if not touch_ups:
        conditions.append(is_major_edit("d"))
    return expr(
        f"CAST(size(filter(edit_days, d -> {' AND '.join(conditions)})) AS BIGINT)"
    )


def with_cadence(items: DataFrame, as_of: date, hindsight: bool = True) -> DataFrame:
    """Add `revision_days` (major `edit_days` since a year before `as_of`) and the edit rate.

    If `hindsight` is False, edits dated after `as_of` are ignored for point-in-time correctness.
    """
    revision_days = count_edit_days(
        subtract_year(as_of), until=None if hindsight else as_of
    )
    return with_edit_rate(items.withColumn("revision_days", revision_days), as_of)


def with_edit_rate(items: DataFrame, as_of: date) -> DataFrame:
    """Add `interval_days` and `changefreq`, derived from `revision_days`.

    The item's total age is divided by one year's edit days, which biases older items toward lower
    change frequencies.
    """
    age_sql = f"datediff({sql_date_literal(as_of)}, published_on)"
    return items.withColumn(
        "interval_days", expr(f"if(revision_days = 0, 0D, {age_sql} / revision_days)")
    ).withColumn("changefreq", change_frequency(col("interval_days")))


def revision_cadence(items: DataFrame, posts: DataFrame, as_of: date) -> DataFrame:
    """Add `edit_days`, `revision_days`, `interval_days` and `changefreq` to visible items."""
    return with_cadence(with_edit_days(items, posts, after=subtract_year(as_of)), as_of)
