"""Jobs that process previously collected sitemap files.

A snapshot is the set of a site's valid files that share a `stored_on` date.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from waymark.defaults import AS_OF
from waymark.functions.predicates import IS_VISIBLE
from waymark.functions.times import sql_date_literal, utc_date
from waymark.operators.entries import URL_FIELDS, build_entries
from waymark.operators.joins import join_lookup, join_sites, union_all
from waymark.operators.permalinks import item_permalinks
from waymark.operators.saves import get_invalidation_events
from waymark.sinks.publishing import compress
from waymark.sources.content import read_content, read_settings
from waymark.sources.export import read_table
from waymark.sources.sitemaps import (
    over_all_cores,
    parse_bodies,
    parse_files,
    parse_latest_snapshots,
)
from waymark.storage.files import FileStore
from waymark.storage.scratch import materialize, resolve_output_folder, scratch_scope
from waymark.storage.tables import Table

_URL_KEY = ["site_id", "loc"]
_RESTORED_FILES_SCHEMA = "file_id long, site_id long, folder string, name string"


def read_sitemaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Restore the stored sitemaps as files, and parse them into a typed table of URLs.

    Writes the `files` folder and the `sitemap_urls` table to `output`. Invalid files produce no
    rows and are listed with a `reason` in the `unsound_files` table.
    """
    output = resolve_output_folder(spark, output)
    store = FileStore.at(spark, f"{output}/files")
    stored_files = over_all_cores(read_table(spark, source, "sitemap_files"))
    with scratch_scope():
        restored_files = stored_files.mapInArrow(
            partial(_restore_files, store=store), _RESTORED_FILES_SCHEMA
        )
        parsed = parse_files(restored_files, store)
        invalid_files = parsed.files.selectExpr(
            "file_id", "site_id", "problem AS reason"
        ).dropna()
        Table(spark, f"{output}/unsound_files").replace(invalid_files)
        urls = parsed.urls.select("file_id", "url_no", "site_id", *URL_FIELDS)
        return Table(spark, f"{output}/sitemap_urls").replace(urls)


def sitemap_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the URL, priority, change frequency and lastmod in each site's latest snapshot.

    Fields are reported as raw text. `output/sitemap_report` is sorted by site, file and
    position.
    """
    capitalized_sql = "upper(left(changefreq, 1)) || substr(changefreq, 2)"
    freq_sql = f"if(changefreq RLIKE '^[a-z]', {capitalized_sql}, changefreq)"
    report_columns = {
        "url": "loc",
        "weight": "priority",
        "freq": freq_sql,
        "lastmod": "lastmod",
    }
    raw_urls = parse_latest_snapshots(read_table(spark, source, "sitemap_files")).texts
    report = raw_urls.selectExpr(
        "file_id",
        "url_no",
        "site_id",
        *(f"coalesce({sql}, '') AS {name}" for name, sql in report_columns.items()),
    )
    table = Table(spark, f"{resolve_output_folder(spark, output)}/sitemap_report")
    return table.replace(report.orderBy("site_id", "file_id", "url_no"))


def invalidate_stored_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign each stored file a `verdict`: 'valid', or the reason it can no longer be served.

    Valid files are copied in full to `output/valid_files`; `output/withdrawn_files` lists the rest.
    """
    output = resolve_output_folder(spark, output)
    files = read_table(spark, source, "sitemap_files")
    invalidations = get_invalidation_events(
        read_table(spark, source, "save_events"),
        read_table(spark, source, "settings_saves"),
    )
    latest_dates = (
        invalidations.select("site_id", "kind", utc_date("ts").alias("day"))
        .union(files.selectExpr("site_id", "'stored' AS kind", "stored_on AS day"))
        .groupBy("site_id")
        .pivot("kind", ["stored", "settings", "content"])
        .agg(F.max("day"))
    )
    sites = read_settings(spark, source).select(
        "site_id", "is_open", "settings_version"
    )
    verdict_sql = """CASE WHEN is_open IS NULL THEN 'site_gone'
                      WHEN NOT is_open THEN 'site_private'
                      WHEN stored > stored_on THEN 'superseded'
                      WHEN settings_version IS NULL THEN 'unversioned'
                      WHEN settings >= stored_on THEN 'settings_saved'
                      WHEN content >= stored_on THEN 'content_changed'
                      ELSE 'valid' END"""
    enriched_files = join_sites(
        files, sites.join(latest_dates, "site_id"), "file_id", how="left"
    )
    verdicts = materialize(
        enriched_files.selectExpr("file_id", "site_id", f"{verdict_sql} AS verdict"),
        "verdicts",
    )

    valid_files = files.join(
        verdicts.where("verdict = 'valid'"), "file_id", "left_semi"
    )
    Table(spark, f"{output}/valid_files").replace(valid_files)
    Table(spark, f"{output}/withdrawn_files").replace(
        verdicts.where("verdict <> 'valid'")
    )
    return verdicts


def sitemap_diff(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Diff a new build against each site's latest snapshot, by URL and `lastmod`."""
    parsed = parse_latest_snapshots(read_table(spark, source, "sitemap_files"))
    content = read_content(spark, source)
    sites_with_snapshot = materialize(
        content.sites.select("site_id").join(parsed.snapshots, "site_id", "left_semi"),
        "sites",
    )
    old_urls = parsed.urls.where("loc IS NOT NULL")
    old_urls = join_sites(old_urls, sites_with_snapshot, "url_no", how="left_semi")
    new_urls = build_entries(content.for_sites(sites_with_snapshot), as_of)
    change_kind_sql = """CASE WHEN NOT in_old THEN 'added'
                          WHEN NOT in_new THEN 'removed'
                          WHEN old_lastmod <=> new_lastmod THEN 'same'
                          ELSE 'redated' END"""
    return (
        old_urls.selectExpr(*_URL_KEY, "lastmod", "false AS is_new")
        .union(new_urls.selectExpr(*_URL_KEY, "lastmod", "true AS is_new"))
        .groupBy(_URL_KEY)
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("max(lastmod) FILTER (WHERE NOT is_new) AS old_lastmod"),
            expr("max(lastmod) FILTER (WHERE is_new) AS new_lastmod"),
        )
        .selectExpr(
            *_URL_KEY, f"{change_kind_sql} AS change_kind", "old_lastmod", "new_lastmod"
        )
    )


def merge_url_table(
    spark: SparkSession, source: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Upsert into `output/known_urls`, a cumulative table of every URL a site has ever listed.

    The first run seeds it from the snapshots, and every run merges in the build for `as_of`.
    Removed URLs are soft-deleted by setting `removed_on`. A merge needs only one row per URL,
    regardless of the number of snapshots. Merges are idempotent but must run in date order.
    """
    output = resolve_output_folder(spark, output)
    urls_table, snapshots_table, watermark_table = (
        Table(spark, f"{output}/{name}")
        for name in ("known_urls", "snapshot_days", "last_merge")
    )
    as_of_sql = sql_date_literal(as_of)
    if (
        not watermark_table.read(if_absent={"day": "date"})
        .where(f"day > {as_of_sql}")
        .isEmpty()
    ):
        raise ValueError(f"a build later than {as_of} has already been merged")
    watermark_table.replace(spark.sql(f"SELECT {as_of_sql} AS day"))
    with scratch_scope():
        if not urls_table.exists():
            parsed = parse_bodies(read_table(spark, source, "sitemap_files"))
            snapshot_urls = parsed.urls.where("loc IS NOT NULL")
            urls_table.replace(
                _seed_known_urls(
                    snapshot_urls, snapshots_table.replace(parsed.snapshots), as_of_sql
                )
            )
        content = read_content(spark, source, output)
        next_snapshots = snapshots_table.read().where(f"stored_on > {as_of_sql}")
        next_snapshots = next_snapshots.groupBy("site_id").agg(
            expr("min(stored_on) AS next_edition")
        )
        sites = content.sites.join(next_snapshots, "site_id", "left").withColumn(
            "day", lit(as_of)
        )
        built_urls = build_entries(content, as_of).groupBy(_URL_KEY)
        built_urls = built_urls.agg(
            expr("max(lastmod) AS built_lastmod"), lit(True).alias("is_built")
        )
        all_urls = urls_table.read().join(built_urls, _URL_KEY, "full")
        all_urls = join_sites(all_urls, sites, "loc", how="left", hot=content.hot_sites)
        return urls_table.replace(_merge_daily_snapshot(all_urls, as_of_sql)).drop(
            "seen_on"
        )


def url_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of each URL's values from the snapshots.

    A version ends at the first snapshot in which the URL is missing or has different values.
    """
    parsed = parse_bodies(read_table(spark, source, "sitemap_files"))
    snapshot_dates = parsed.snapshots.selectExpr(
        "*", "lead(stored_on) OVER (PARTITION BY site_id ORDER BY stored_on) AS next_on"
    )
    urls = join_lookup(
        parsed.urls.where("loc IS NOT NULL"),
        snapshot_dates,
        ["site_id", "stored_on"],
        ["url_no"],
    )
    # URLs are deduplicated per snapshot date, so the snapshot count bounds each window partition.
    url_window = "OVER (PARTITION BY site_id, loc ORDER BY stored_on)"
    is_same_version = (
        f"lag(next_on) {url_window} <=> stored_on AND lag(said) {url_window} <=> said"
    )
    return (
        urls.groupBy(*_URL_KEY, "stored_on", "next_on")
        .agg(
            expr(
                "max_by(struct(lastmod, changefreq, priority), (file_id, url_no)) AS said"
            )
        )
        .selectExpr("*", f"if({is_same_version}, NULL, stored_on) AS started_on")
        .selectExpr("*", f"max(started_on) {url_window} AS valid_from")
        .groupBy(*_URL_KEY, "valid_from", "said")
        .agg(expr("max_by(next_on, stored_on) AS valid_to"))
        .selectExpr(*_URL_KEY, "valid_from", "valid_to", "said.*")
    )


def leaked_urls(spark: SparkSession, source: str) -> DataFrame:
    """Find drafts, protected items and private sites' content exposed in the latest snapshots.

    A URL that also belongs to a visible item on a public site is not considered a leak.
    """
    parsed = parse_latest_snapshots(read_table(spark, source, "sitemap_files"))
    snapshot_urls = parsed.texts.where("loc IS NOT NULL").select(*_URL_KEY, "stored_on")
    reason_sql = f"""CASE WHEN NOT is_open THEN 'private_site'
                      WHEN NOT post_status <=> 'publish' THEN 'not_published'
                      WHEN NOT {IS_VISIBLE} THEN 'protected' END"""
    items = item_permalinks(
        read_table(spark, source, "posts"), read_settings(spark, source)
    )
    items = items.selectExpr("site_id", "post_id", "loc", f"{reason_sql} AS reason")
    public_urls = items.where("reason IS NULL").selectExpr(
        *_URL_KEY, "true AS rightful"
    )
    candidate_urls = (
        union_all([snapshot_urls, public_urls])
        .groupBy(_URL_KEY)
        .agg(expr("max(stored_on) AS stored_on"), expr("count(rightful) AS n_rightful"))
        .where("n_rightful = 0")
    )
    return (
        items.where("reason IS NOT NULL")
        .join(materialize(candidate_urls, "suspect-urls"), _URL_KEY)
        .select("site_id", "post_id", "loc", "reason", "stored_on")
    )


def _seed_known_urls(
    snapshot_urls: DataFrame, snapshots: DataFrame, as_of_sql: str
) -> DataFrame:
    """Aggregate snapshots to one row per URL. `seen_on` keeps only dates that can still be merged."""
    snapshot_dates = snapshots.groupBy("site_id").agg(
        expr("collect_set(stored_on) AS calendar")
    )
    urls = snapshot_urls.groupBy(_URL_KEY).agg(
        expr("collect_set(stored_on) AS days"),
        expr("max((stored_on, lastmod)) AS latest"),
    )
    return join_sites(urls, snapshot_dates, "loc").selectExpr(
        *_URL_KEY,
        "array_min(days) AS first_seen",
        "latest.stored_on AS last_seen",
        "CAST(size(days) AS BIGINT) AS n_editions",
        "latest.lastmod",
        "array_min(filter(calendar, edition -> edition > latest.stored_on)) AS removed_on",
        f"filter(days, edition -> edition >= {as_of_sql}) AS seen_on",
    )


def _merge_daily_snapshot(urls: DataFrame, as_of_sql: str) -> DataFrame:
    """Update each URL based on whether its site was built on `day` and included it (`is_built`)."""
    updates_if_built = {
        "first_seen": "least(first_seen, day)",
        "last_seen": "greatest(last_seen, day)",
        "n_editions": "coalesce(n_editions, 0) + if(array_contains(seen_on, day), 0, 1)",
        "lastmod": """CASE WHEN last_seen > day THEN lastmod
                           WHEN last_seen = day THEN greatest(lastmod, built_lastmod)
                           ELSE built_lastmod END""",
        "removed_on": "if(last_seen > day, removed_on, next_edition)",
        "seen_on": "array_union(coalesce(seen_on, array()), array(day))",
    }
    updates_if_absent = {
        "removed_on": "if(day > last_seen, least(removed_on, day), removed_on)"
    }
    merged_columns = {
        name: expr(f"if(is_built, {sql}, {updates_if_absent.get(name, name)})")
        for name, sql in updates_if_built.items()
    }
    pruned_seen_on = expr(f"filter(seen_on, edition -> edition >= {as_of_sql})")
    return (
        urls.withColumns(merged_columns)
        .withColumn("seen_on", pruned_seen_on)
        .select(*_URL_KEY, *merged_columns)
    )


def _restore_files(
    batches: Iterator[pa.RecordBatch], store: FileStore
) -> Iterator[pa.RecordBatch]:
    """Write each body as DATE/FILE_ID.xml or .xml.gz; stored names are neither unique nor safe."""
    for batch in batches:
        path_columns = {"folder": [], "name": []}
        for file, body in zip(batch.drop_columns("body").to_pylist(), batch["body"]):
            name = f"{file['file_id']}.xml"
            data = body.as_buffer() if body.is_valid else b""
            if file["file_name"].endswith(".gz"):
                name, data = f"{name}.gz", compress(data)
            path_columns["folder"].append(f"/{file['stored_on']}")
            path_columns["name"].append(name)
            store.put(path_columns["folder"][-1], name, data)
        yield pa.record_batch(
            {"file_id": batch["file_id"], "site_id": batch["site_id"]} | path_columns
        )
