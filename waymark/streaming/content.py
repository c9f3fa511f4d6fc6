"""Streaming jobs that update the statistics behind sitemap entries as new post rows arrive."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, expr

from waymark.defaults import AS_OF
from waymark.functions.times import subtract_year
from waymark.operators.listings import ARCHIVE_GRANULARITIES
from waymark.operators.revisions import select_revisions, with_cadence
from waymark.operators.visibility import ITEM_KEY, filter_visible_items
from waymark.sources.export import read_table, stream_table
from waymark.storage.buckets import partition_by_site_bucket, prune_site_buckets
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table
from waymark.streaming.runner import TriggerConfig, maintain_table, upsert_into

_CADENCE_SCHEMA = {
    "site_id": "long",
    "post_id": "long",
    "revision_days": "long",
    "last_revised_on": "date",
    "interval_days": "double",
    "changefreq": "string",
}


def stream_revision_cadence(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the change frequency of recently edited items into `output/revision_cadence`.

    The streaming state is each item's set of edit days, so an item is looked up once per
    micro-batch regardless of its revision count. The lookup table is materialized once and
    partitioned by site bucket, so a micro-batch reads only the buckets it needs.
    """
    table = Table(
        spark, f"{resolve_output_folder(spark, output)}/revision_cadence", ITEM_KEY
    )
    items = filter_visible_items(read_table(spark, source, "posts")).select(
        *ITEM_KEY, "published_on"
    )
    get_item_lookup = cache(
        lambda: materialize(partition_by_site_bucket(items), "items", lasting=True)
    )
    edit_days_by_item = (
        select_revisions(
            stream_table(spark, source, "posts", trigger_config.files_per_batch),
            subtract_year(as_of),
        )
        .groupBy(ITEM_KEY)
        .agg(expr("collect_set(revised_on) AS edit_days"))
    )

    def upsert_cadence(batch_df: DataFrame) -> None:
        cadence = (
            with_cadence(
                batch_df.join(
                    prune_site_buckets(get_item_lookup(), batch_df), ITEM_KEY
                ),
                as_of,
            )
            .where("revision_days > 0")
            .withColumn("last_revised_on", array_max("edit_days"))
        )
        table.upsert(cadence.selectExpr(*_CADENCE_SCHEMA))

    maintain_table(table, edit_days_by_item, upsert_cadence, trigger_config)
    return table.read(if_absent=_CADENCE_SCHEMA)


def stream_archive_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each archive's post count and dates into `output/archive_stats` as posts arrive."""
    key = ["site_id", "section", "period_start"]
    periods = ", ".join(
        f"'{name}', {archive.period_of_post}"
        for name, archive in ARCHIVE_GRANULARITIES.items()
    )
    stats = (
        filter_visible_items(
            stream_table(spark, source, "posts", trigger_config.files_per_batch), "post"
        )
        .where("published_on IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(ARCHIVE_GRANULARITIES)}, {periods}) AS (section, period_start)",
        )
        .groupBy(key)
        .agg(
            expr("count(*) AS num_posts"),
            expr("min(published_on) AS first_published"),
            expr("max(modified_on) AS lastmod"),
        )
    )
    table = Table(spark, f"{resolve_output_folder(spark, output)}/archive_stats", key)
    return upsert_into(table, stats, trigger_config)
