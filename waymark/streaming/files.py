"""Streaming ingestion of collected sitemap files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.operators.joins import join_lookup
from waymark.sources.export import stream_table
from waymark.sources.sitemaps import parse_bodies
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table
from waymark.streaming.runner import TriggerConfig, maintain_table

_SNAPSHOT_SCHEMA = {"site_id": "long", "stored_on": "date"}
_URL_SCHEMA = {
    "site_id": "long",
    "loc": "string",
    "stored_on": "date",
    "lastmod": "date",
}


def stream_sitemap_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the URLs of each site's latest snapshot in `output/advertised_urls`.

    A valid file with a later date replaces the site's rows, even if it lists no URLs. A file with
    the same date is merged in, and an older one is ignored. Invalid files are recorded in
    `output/rejected_files`.
    """
    output = resolve_output_folder(spark, output)
    urls_table = Table(spark, f"{output}/advertised_urls", ["site_id"])
    snapshots_table = Table(spark, f"{output}/latest_snapshots", ["site_id"])
    rejected_table = Table(spark, f"{output}/rejected_files", ["file_id"])

    def ingest_files(batch_df: DataFrame) -> None:
        parsed = parse_bodies(batch_df)
        invalid_files = parsed.files.where("problem IS NOT NULL")
        rejected_table.upsert(invalid_files.withColumnRenamed("problem", "reason"))

        stored_snapshots = snapshots_table.read(
            if_absent=_SNAPSHOT_SCHEMA
        ).withColumnRenamed("stored_on", "known_on")
        latest_snapshots = materialize(
            parsed.snapshots.groupBy("site_id")
            .agg(expr("max(stored_on) AS stored_on"))
            .join(stored_snapshots, "site_id", "left")
            .where("known_on IS NULL OR stored_on >= known_on")
            .drop("known_on"),
            "snapshots",
        )
        candidate_urls = parsed.urls.where("loc IS NOT NULL").selectExpr(*_URL_SCHEMA)
        candidate_urls = candidate_urls.unionByName(
            urls_table.read(if_absent=_URL_SCHEMA)
        )
        current_urls = (
            join_lookup(
                candidate_urls,
                latest_snapshots,
                list(_SNAPSHOT_SCHEMA),
                ["loc"],
                "left_semi",
            )
            .groupBy("site_id", "loc", "stored_on")
            .agg(expr("max(lastmod) AS lastmod"))
        )
        urls_table.upsert(current_urls, clear=latest_snapshots)
        snapshots_table.upsert(latest_snapshots)

    sitemap_files = stream_table(
        spark, source, "sitemap_files", trigger.files_per_batch
    )
    maintain_table(urls_table, sitemap_files, ingest_files, trigger)
    return urls_table.read(if_absent=_URL_SCHEMA)
