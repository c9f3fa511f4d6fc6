"""Streaming jobs that correlate save events with crawler requests."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from waymark.functions.predicates import IS_CHANGE
from waymark.operators.joins import join_lookup, join_sites, union_all
from waymark.operators.permalinks import item_permalinks
from waymark.operators.requests import (
    ADDRESS,
    ASKS_FOR_SITEMAP,
    addressed,
    sitemap_fetches,
    with_address,
)
from waymark.operators.saves import get_invalidation_events
from waymark.operators.timeline import next_event
from waymark.operators.visibility import ITEM_KEY
from waymark.sources.content import read_settings
from waymark.sources.export import read_table, stream_table
from waymark.storage.buckets import partition_by_site_bucket, prune_site_buckets
from waymark.storage.logs import EventLog
from waymark.storage.scratch import materialize, resolve_output_folder
from waymark.storage.tables import Table
from waymark.streaming.runner import TriggerConfig, maintain_table

_INVALIDATION_SCHEMA = {
    "site_id": "long",
    "kind": "string",
    "log_id": "long",
    "ts": "timestamp",
}
_BATCH_ID_SCHEMA = {"batch_id": "long"}
_CACHE_STATE_SCHEMA = {
    "site_id": "long",
    "last_fetched": "timestamp",
    "n_pending": "long",
    "stale_since": "timestamp",
    "cache_state": "string",
}
_REQUEST_SCHEMA = {
    "request_id": "long",
    "host": "string",
    "uri": "string",
    "ts": "timestamp",
}
_CHANGE_COLUMNS = ["event_id", "site_id", "loc", "ts"]
_RECRAWL_SCHEMA = {
    "event_id": "long",
    "site_id": "long",
    "loc": "string",
    "ts": "timestamp",
    "request_id": "long",
    "crawled_at": "timestamp",
}


def stream_cache_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track which sites have a stale cached sitemap in `output/cache_state`.

    A fetch builds the cached file, and a later content change or settings save invalidates it.
    Invalidations are appended to `output/invalidations` and counted incrementally per site. The
    count is only recomputed after a fetch, so the cost of a site that is never fetched does not
    grow with its backlog.
    """
    output = resolve_output_folder(spark, output)
    state_table = Table(spark, f"{output}/cache_state", ["site_id"])
    invalidation_log = EventLog(
        f"{output}/invalidations", _INVALIDATION_SCHEMA | _BATCH_ID_SCHEMA
    )
    settings = read_settings(spark, source)
    saves, settings_saves, requests = (
        stream_table(spark, source, table_name, trigger.files_per_batch)
        for table_name in ("save_events", "settings_saves", "crawl_requests")
    )
    events = union_all(
        [
            get_invalidation_events(saves, settings_saves).select(
                *_INVALIDATION_SCHEMA
            ),
            requests.where(ASKS_FOR_SITEMAP).select(*_REQUEST_SCHEMA),
        ]
    )

    def update_cache_state(batch_df: DataFrame) -> None:
        invalidations = batch_df.where("kind IS NOT NULL")
        invalidation_log.append(invalidations)
        batch_id = lit(batch_df.agg(F.max("batch_id")).first()[0]).cast("long")
        fetches = sitemap_fetches(batch_df.select(*_REQUEST_SCHEMA), settings)
        affected_sites = materialize(
            union_all(
                [invalidations.select("site_id"), fetches.select("site_id", "ts")]
            )
            .groupBy("site_id")
            .agg(expr("max(ts) AS fetched"))
            .join(settings, "site_id", "left_semi")
            .join(
                state_table.read(if_absent=_CACHE_STATE_SCHEMA | _BATCH_ID_SCHEMA),
                "site_id",
                "left",
            )
            .where(~col("batch_id").eqNullSafe(batch_id))
            .withColumn("batch_id", batch_id)
            .withColumn(
                "refetched",
                expr("NOT greatest(fetched, last_fetched) <=> last_fetched"),
            )
            .withColumn("last_fetched", greatest("fetched", "last_fetched")),
            "touched-sites",
        )
        state_table.upsert(
            _compute_cache_state(
                affected_sites, invalidation_log.since_earliest(batch_df)
            )
        )

    maintain_table(state_table, events, update_cache_state, trigger)
    return state_table.read(if_absent=_CACHE_STATE_SCHEMA).select(*_CACHE_STATE_SCHEMA)


def stream_change_recrawls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    within_hours: int = 24,
) -> DataFrame:
    """Match each content change to the first crawl of its URL in `output/change_recrawls`.

    A change is written immediately as unmatched, then updated when its request arrives. Spark's
    stream-stream outer join would drop late rows and pair every change of a URL with every request.
    Permalinks are materialized once, partitioned by site bucket, so each micro-batch reads only the
    buckets it needs.
    """
    output = resolve_output_folder(spark, output)
    recrawls_table = Table(spark, f"{output}/change_recrawls", ["event_id"])
    request_log = EventLog(f"{output}/seen_requests", _REQUEST_SCHEMA)
    within_micros = within_hours * 3600 * 1_000_000
    saves, requests = (
        stream_table(spark, source, table_name, trigger.files_per_batch)
        for table_name in ("save_events", "crawl_requests")
    )
    events = union_all(
        [
            saves.where(IS_CHANGE).select("event_id", *ITEM_KEY, "ts"),
            addressed(requests).selectExpr(*_REQUEST_SCHEMA),
        ]
    )

    @cache
    def get_permalinks() -> DataFrame:
        items = item_permalinks(
            read_table(spark, source, "posts"), read_settings(spark, source)
        )
        return materialize(
            partition_by_site_bucket(items.select(*ITEM_KEY, "loc")),
            "links",
            lasting=True,
        )

    def update_recrawls(batch_df: DataFrame) -> None:
        new_requests = batch_df.where("request_id IS NOT NULL")
        request_log.append(new_requests)
        visit_ranges = new_requests.groupBy(ADDRESS).agg(
            expr("min(ts) AS first_visit"), expr("max(ts) AS last_visit")
        )
        cutoff = new_requests.selectExpr(
            f"timestamp_micros(unix_micros(min(ts)) - {within_micros})"
        ).scalar()
        stored_changes = with_address(
            recrawls_table.read(if_absent=_RECRAWL_SCHEMA).where(col("ts") >= cutoff)
        )
        to_rematch = join_lookup(
            stored_changes, visit_ranges, ADDRESS, ["event_id"]
        ).where(
            f"ts <= last_visit AND unix_micros(first_visit) - unix_micros(ts) <= {within_micros}"
        )
        new_changes = batch_df.where("event_id IS NOT NULL").select(
            "event_id", *ITEM_KEY, "ts"
        )
        with_urls = join_lookup(
            new_changes,
            prune_site_buckets(get_permalinks(), new_changes),
            ITEM_KEY,
            ["event_id"],
        )
        changes = (
            with_urls.select(_CHANGE_COLUMNS)
            .union(to_rematch.select(_CHANGE_COLUMNS))
            .distinct()
        )
        changes = materialize(with_address(changes), "changes")
        recrawls_table.upsert(
            _match_first_crawls(
                changes, request_log.since_earliest(changes), within_micros
            )
        )

    maintain_table(recrawls_table, events, update_recrawls, trigger)
    return recrawls_table.read(if_absent=_RECRAWL_SCHEMA)


def _compute_cache_state(sites: DataFrame, invalidations: DataFrame) -> DataFrame:
    """Recount pending invalidations for refetched sites; otherwise add those new in this batch."""
    deduplicated = invalidations.groupBy(*_INVALIDATION_SCHEMA).agg(
        expr("min(batch_id) AS first_batch")
    )
    site_counts = (
        join_sites(deduplicated, sites, "log_id")
        .where("last_fetched IS NULL OR ts > last_fetched")
        .where("refetched OR first_batch = batch_id")
        .groupBy("site_id")
        .agg(expr("count(*) AS n_counted"), expr("min(ts) AS earliest"))
    )
    pending_columns = {
        "n_pending": expr(
            "if(refetched, 0, coalesce(n_pending, 0)) + coalesce(n_counted, 0)"
        ),
        "stale_since": expr("least(if(refetched, NULL, stale_since), earliest)"),
    }
    cache_state_expr = """CASE WHEN last_fetched IS NULL THEN 'never_built'
                    WHEN n_pending > 0 THEN 'stale'
                    ELSE 'fresh' END"""
    return (
        sites.join(site_counts, "site_id", "left")
        .withColumns(pending_columns)
        .withColumn("cache_state", expr(cache_state_expr))
        .select(*_CACHE_STATE_SCHEMA, *_BATCH_ID_SCHEMA)
    )


def _match_first_crawls(
    changes: DataFrame, requests: DataFrame, within_micros: int
) -> DataFrame:
    """Left-join each change to the next request for its URL, if within `within_micros`."""
    changes_with_host = changes.where("host IS NOT NULL")
    earliest_changes = changes_with_host.groupBy(ADDRESS).agg(expr("min(ts) AS since"))
    candidate_requests = join_lookup(
        requests, earliest_changes, ADDRESS, ["request_id"]
    ).where("ts >= since")
    is_in_window = f"unix_micros(hit.ts) - unix_micros(ts) <= {within_micros}"
    matched = next_event(
        changes_with_host, candidate_requests, ADDRESS, "struct(ts, request_id)", "hit"
    ).selectExpr(
        *_CHANGE_COLUMNS,
        f"if({is_in_window}, hit.request_id, NULL) AS request_id",
        f"if({is_in_window}, hit.ts, NULL) AS crawled_at",
    )
    return union_all([matched, changes.where("host IS NULL").select(_CHANGE_COLUMNS)])
