"""Jobs that publish sitemap files for a web server to serve, and notify search engines.

They share one `Publication` in `output`, and all use the site settings saved there.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waymark.defaults import AS_OF, BYTES_PER_FILE, PING_ENDPOINT, REBUILD_DELAY_SECONDS
from waymark.extensions.hooks import Extension, with_extensions
from waymark.functions.urls import GZIPPED_SITEMAP_FILE
from waymark.operators.batching import rebuild_batches
from waymark.operators.documents import SitemapLayout
from waymark.operators.joins import join_sites
from waymark.operators.requests import fetch_outcomes, sitemap_fetches
from waymark.operators.saves import content_changes, get_invalidation_events
from waymark.plans.build import BuiltEntries, extended_entries, run_extension_hooks
from waymark.session import run_concurrently
from waymark.sinks import notifications, publishing
from waymark.sinks.notifications import Senders
from waymark.sinks.publication import MANIFEST_COLUMNS, SETUP, Publication
from waymark.sinks.publishing import get_publishable_sites
from waymark.sources.content import Content, read_content, read_settings
from waymark.sources.export import read_table
from waymark.sources.published import advertised_runs, count_moves, read_published
from waymark.storage.scratch import materialize, resolve_output_folder, scratch_scope
from waymark.storage.tables import Table

# The reason a site's files were replaced. If several apply, the first match takes precedence.
_CONFIG_CHANGE_SQL = """CASE
    WHEN NOT was.release <=> now.release THEN 'upgraded'
    WHEN NOT was.extensions <=> now.extensions THEN 'extensions_changed'
    WHEN NOT was.layout <=> now.layout THEN 'layout_changed' END"""
_SITE_CHANGE_SQL = f"""CASE
    WHEN now IS NULL THEN 'left'
    WHEN was IS NULL THEN 'joined'
    WHEN now.status <> 'published' THEN 'refused'
    WHEN was.blog_public <> now.blog_public THEN if(now.blog_public, 'made_public', 'made_private')
    WHEN was.permalink_structure <> now.permalink_structure THEN 'links_changed'
    WHEN NOT was.folder <=> now.folder THEN 'moved'
    WHEN was.settings_digest <> now.settings_digest THEN 'settings_changed'
    ELSE coalesce({_CONFIG_CHANGE_SQL}, 'settings_changed') END"""
_PROCESSED_SAVES_SCHEMA = {
    "site_id": "long",
    "n_changes": "long",
    "changes_digest": "long",
}

SMALL_FILE_BYTES = 32 << 10


def publish_sitemaps(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Build and publish every site's sitemap, plain and gzipped; return the per-site manifest.

    A site is rejected if its URL maps to an unsafe folder or collides with another site's folder,
    and `output/manifest` records the reason. A private site publishes an empty sitemap, and the
    files of deleted, moved or newly rejected sites are emptied.
    """
    output = resolve_output_folder(spark, output)
    with scratch_scope():
        content = with_extensions(read_content(spark, source, output), extensions)
        publication = Publication(spark, output, layout)
        entry_store = BuiltEntries(spark, output)
        resolve_sites = partial(publication.network, content.settings)
        build_entries = partial(extended_entries, content, as_of, extensions, output)
        network_sites, entries = run_concurrently(spark, [resolve_sites, build_entries])
        if entry_store.exists():
            entries = entry_store.replace(entries, content.settings)
        return publication.publish(entries, network_sites).select(MANIFEST_COLUMNS)


def publish_split_sitemaps(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(urls_per_file=200),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Publish large sites as several small files with an index; return the per-file manifest.

    A crawler can then skip files whose `lastmod` in the index is unchanged.
    """
    output = resolve_output_folder(spark, output)
    publish_sitemaps(spark, source, as_of, output, layout, extensions)
    return Publication(spark, output).files().drop("n_bytes", "problem")


def publish_within_limits(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(
        bytes_per_file=BYTES_PER_FILE, on_invalid="repair"
    ),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Publish every URL in well-formed, size-limited files; return the per-file manifest.

    Entries are packed greedily, up to the layout's URL and byte limits. URLs are percent-encoded
    and unknown frequency labels are omitted, so no entry can invalidate its file. An entry that
    alone exceeds the byte limit gets its own file, with a `problem` in `output/file_manifest`. Pass
    the same layout to the jobs that update this output.
    """
    output = resolve_output_folder(spark, output)
    publish_sitemaps(spark, source, as_of, output, layout, extensions)
    return Publication(spark, output).files().drop("last_loc", "lastmod", "problem")


def publish_small_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run `publish_within_limits` with a 32 KiB file size limit."""
    layout = SitemapLayout(bytes_per_file=SMALL_FILE_BYTES, on_invalid="repair")
    return publish_within_limits(spark, source, output=output, layout=layout)


def write_sitemaps(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] | None = None,
) -> DataFrame:
    """Publish every site from the `output/entries` table, building only missing or stale sites.

    Run this after `rebuild_changed_sites` or `run_extension_hooks`. Sites that are missing from the
    table, or were built before a save or with different settings, are first built into it as of
    `as_of`. If `extensions` is given, sites built with different extensions are rebuilt too.
    Returns the per-site manifest.
    """
    output = resolve_output_folder(spark, output)
    active_extensions = extensions or ()
    with scratch_scope():
        content = with_extensions(
            read_content(spark, source, output), active_extensions
        )
        publication = Publication(spark, output, layout)
        entry_store = BuiltEntries(spark, output)
        if not entry_store.exists():
            run_extension_hooks(spark, source, as_of, output, active_extensions)
        target_settings = (
            content.settings.drop("extensions")
            if extensions is None
            else content.settings
        )
        sites_to_build = materialize(
            entry_store.missing(target_settings).union(
                entry_store.outdated(target_settings)
            ),
            "sites",
        )
        if not sites_to_build.isEmpty():
            subset = content.for_sites(sites_to_build)
            entry_store.update(
                extended_entries(subset, as_of, active_extensions, output),
                subset.settings,
                sites_to_build,
            )
        built_extensions = entry_store.covered().select("site_id", "extensions")
        network_sites = publication.network(
            content.settings.drop("extensions").join(built_extensions, "site_id")
        )
        return publication.publish(entry_store.read(), network_sites).select(
            MANIFEST_COLUMNS
        )


def invalidate_on_save(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date = AS_OF,
    saves: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Rebuild stored entries and files only for sites with unprocessed save events.

    `saves` is the folder containing the event log, and defaults to `source`. `output/handled_saves`
    stores a digest of each site's changes, so late-arriving events are detected and duplicates are
    ignored. The sites' entries are invalidated first, so no other job can republish stale entries
    even if this one fails. Returns the manifest rows of the rebuilt sites, with `n_changes`.
    """
    publication = Publication(spark, output, layout)
    processed_saves = Table(spark, f"{output}/handled_saves", ["site_id"])
    change_digests = (
        content_changes(read_table(spark, saves or source, "save_events"))
        .groupBy("site_id")
        .agg(
            expr("count(*) AS n_changes"),
            expr("bit_xor(xxhash64(event_id)) changes_digest"),
        )
    )
    changed_sites = materialize(
        change_digests.subtract(
            processed_saves.read(if_absent=_PROCESSED_SAVES_SCHEMA)
        ),
        "sites",
    )
    has_changes = not changed_sites.isEmpty()
    if has_changes:
        BuiltEntries(spark, output).invalidate(changed_sites)
    content = with_extensions(read_content(spark, source, output), extensions)
    network_sites = publication.network(content.settings)
    manifest = publish_sites(
        publication, content, network_sites, changed_sites, as_of, extensions
    )
    if has_changes:
        processed_saves.upsert(
            changed_sites.join(publication.held(), "site_id", "left_anti")
        )
    return manifest.join(changed_sites, "site_id").select(
        *MANIFEST_COLUMNS, "n_changes"
    )


def refresh_on_extension_change(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date = AS_OF,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Republish only the sites whose release, extensions or layout have changed.

    The release is the layout's `generator`, and `Installed` defines which sites use an extension.
    Stored entries are replaced along with the files. Returns `output/setup_changes`, which lists
    the affected sites that are published, with a `reason`, their current `n_urls`, and the counts
    of distinct URLs added and removed (`n_added` and `n_withdrawn`).
    """
    publication = Publication(spark, output, layout)
    with scratch_scope():
        content = with_extensions(read_content(spark, source, output), extensions)
        network_sites = publication.network(content.settings)
        existing_sites = publication.manifest().join(
            network_sites, "site_id", "left_semi"
        )
        changed_sites = existing_sites.select("site_id", *SETUP).subtract(
            network_sites.select("site_id", *SETUP)
        )
        changes = _republish_and_diff(
            publication, content, network_sites, changed_sites, as_of, extensions
        )
        changes = changes.where("now.status = 'published'").selectExpr(
            "site_id",
            f"{_CONFIG_CHANGE_SQL} AS reason",
            "now.n_urls",
            "n_added",
            "n_withdrawn",
        )
        return Table(spark, f"{output}/setup_changes").replace(changes)


def withdraw_on_site_change(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date = AS_OF,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Republish only the sites whose settings have changed since `output` was published.

    The old files of deleted, moved or newly rejected sites are emptied, and new sites are
    published. `output/site_changes` lists every affected site with a `reason`, its current
    `n_urls`, and `n_withdrawn`, the count of distinct URLs removed. Returns only the privacy and
    permalink structure changes, since stale URLs are harmful in those cases.
    """
    publication = Publication(spark, output, layout)
    with scratch_scope():
        content = with_extensions(read_content(spark, source, output), extensions)
        network_sites = publication.network(content.settings)
        new_sites = network_sites.join(
            publication.manifest(), "site_id", "left_anti"
        ).select("site_id")
        changed_sites = publication.outdated(network_sites).union(new_sites).distinct()
        changes = _republish_and_diff(
            publication, content, network_sites, changed_sites, as_of, extensions
        ).selectExpr(
            "site_id",
            f"{_SITE_CHANGE_SQL} AS reason",
            "nvl(now.n_urls, 0) AS n_urls",
            "n_withdrawn",
        )
        changes = Table(spark, f"{output}/site_changes").replace(changes)
    return changes.where(
        col("reason").isin("made_private", "made_public", "links_changed")
    )


def verify_published_sitemaps(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Publish all sitemaps, read them back as a crawler would, and return the parsed result.

    Fails if a file is malformed, differs from its gzipped copy or does not match the manifest.
    """
    output = resolve_output_folder(spark, output)
    manifest = publish_sitemaps(spark, source, as_of, output, layout, extensions)
    return read_published(manifest, Publication(spark, output).root)


def robots_sitemap_lines(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Generate each public site's robots.txt sitemap line, publishing missing sitemaps first.

    The line points to the gzipped file if it exists. The result overwrites `output/robots_lines`.
    """
    output = resolve_output_folder(spark, output)
    content = with_extensions(read_content(spark, source, output), extensions)
    publication = Publication(spark, output, layout)
    network_sites = publication.network(content.settings)
    public_sites = network_sites.where("status = 'published' AND blog_public")
    sites = publishing.with_advertised_file(public_sites, publication.root)
    sites_without_file = sites.where("file_name IS NULL")
    publish_sites(
        publication, content, network_sites, sites_without_file, as_of, extensions
    )

    line_sql = (
        f"concat('Sitemap: ', base, '/', coalesce(file_name, '{GZIPPED_SITEMAP_FILE}'))"
    )
    unpublished_sites = sites_without_file.join(
        publication.held(), "site_id", "left_semi"
    )
    published_sites = sites.join(unpublished_sites, "site_id", "left_anti")
    lines = published_sites.selectExpr("site_id", f"{line_sql} AS robots_line")
    return Table(spark, f"{output}/robots_lines").replace(lines)


def rebuild_on_request(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    layout: SitemapLayout = SitemapLayout(),
    extensions: Sequence[Extension] = (),
) -> DataFrame:
    """Route crawlers' sitemap requests to their sites, and report which were cache hits.

    Publishes the current sitemap of every requested site; other sites are not built.
    The result overwrites `output/fetch_outcomes`.
    """
    output = resolve_output_folder(spark, output)
    content = with_extensions(read_content(spark, source, output), extensions)
    fetches = sitemap_fetches(
        read_table(spark, source, "crawl_requests"), content.settings
    )
    invalidations = get_invalidation_events(
        read_table(spark, source, "save_events"),
        read_table(spark, source, "settings_saves"),
    )
    outcomes_table = Table(spark, f"{output}/fetch_outcomes")
    publication = Publication(spark, output, layout)
    resolve_sites = partial(publication.network, content.settings)
    network_sites, outcomes = run_concurrently(
        spark,
        [
            resolve_sites,
            lambda: outcomes_table.replace(fetch_outcomes(fetches, invalidations)),
        ],
    )

    requested_sites = outcomes.where("outcome = 'first_build'")
    publish_sites(
        publication, content, network_sites, requested_sites, as_of, extensions
    )
    return outcomes


def deliver_notifications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    outbox: str | None = None,
    now: datetime | None = None,
    senders: Senders = Senders(),
    endpoints: Sequence[str] = (PING_ENDPOINT,),
    delay_seconds: int = REBUILD_DELAY_SECONDS,
) -> DataFrame:
    """Send due sitemap notifications to each search engine, and return the full request history.

    `outbox` is the path of the table maintained by `refresh_on_save`. If it is omitted, as for
    sites that rebuild on request, each rebuild batch in the save event log becomes a notification.
    Each endpoint is rate-limited to one request per site every `delay_seconds`, tracked in
    `output/deliveries`.
    """
    if outbox:
        pending = Table(spark, outbox).read()
    else:
        changes = content_changes(read_table(spark, source, "save_events"))
        sites = get_publishable_sites(read_settings(spark, source)).where("blog_public")
        batches = materialize(rebuild_batches(changes, delay_seconds), "batches")
        pending = join_sites(
            batches, notifications.with_ping_urls(sites, PING_ENDPOINT), "due_at"
        )
    ledger = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/deliveries",
        notifications.LEDGER_KEY,
    )
    now = now or datetime.now(timezone.utc)
    pending_by_endpoint = notifications.for_engines(pending, endpoints)
    notifications.deliver(pending_by_endpoint, ledger, now, senders, delay_seconds)
    return notifications.requests(ledger.read())


def publish_sites(
    publication: Publication,
    content: Content,
    network_sites: DataFrame,
    selected_sites: DataFrame,
    as_of: date,
    extensions: Sequence[Extension],
) -> DataFrame:
    """Build entries for `selected_sites` only, if any, and pass them to `Publication.publish`.

    If the output has stored entries, those of the selected sites are replaced first.
    """
    if selected_sites.isEmpty():
        return publication.manifest().limit(0)
    with scratch_scope():
        subset = content.for_sites(selected_sites)
        entries = extended_entries(subset, as_of, extensions, publication.output)
        entry_store = BuiltEntries(selected_sites.sparkSession, publication.output)
        if entry_store.exists():
            entries = entry_store.update(entries, subset.settings, selected_sites)
        return publication.publish(entries, network_sites, selected_sites)


def _republish_and_diff(
    publication: Publication,
    content: Content,
    network_sites: DataFrame,
    selected_sites: DataFrame,
    as_of: date,
    extensions: Sequence[Extension],
) -> DataFrame:
    """Republish sites; return old (`was`) and new (`now`) manifest rows with URL diff counts."""
    selected_sites = materialize(selected_sites.select("site_id"), "sites")
    old_manifest = publication.manifest().join(selected_sites, "site_id", "left_semi")
    old_runs = advertised_runs(old_manifest, publication.root)
    new_manifest = publish_sites(
        publication, content, network_sites, selected_sites, as_of, extensions
    )
    diff_counts = count_moves(old_runs, advertised_runs(new_manifest, publication.root))
    return (
        old_manifest.selectExpr("site_id", "struct(*) AS was")
        .join(new_manifest.selectExpr("site_id", "struct(*) AS now"), "site_id", "full")
        .join(publication.held(), "site_id", "left_anti")
        .join(diff_counts, "site_id", "left")
        .fillna(0, ["n_added", "n_withdrawn"])
    )
