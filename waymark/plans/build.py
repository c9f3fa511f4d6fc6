"""Jobs that build full sitemaps as entries, XML elements or XML documents."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, when

from waymark.defaults import AS_OF
from waymark.extensions.bundled import BUNDLED_EXTENSIONS, FEED_EXTENSIONS
from waymark.extensions.hooks import (
    Extension,
    Installed,
    build_with_extensions,
    with_extensions,
)
from waymark.operators import documents
from waymark.operators.documents import SitemapLayout
from waymark.operators.entries import (
    ENTRY_COLUMNS,
    ENTRY_KEY,
    PUBLISHABLE_COLUMNS,
    URL_FIELDS,
    UrlRewriter,
    build_entries,
    extra_entries,
)
from waymark.operators.joins import union_all
from waymark.plans.ingest import load_catalog
from waymark.sources.catalog import CATALOG_SOURCE
from waymark.sources.content import Content, read_content
from waymark.storage.scratch import resolve_output_folder, scratch_scope
from waymark.storage.tables import Table

_BUILT_SITES_SCHEMA = {
    "site_id": "long",
    "settings_digest": "long",
    "extensions": "array<string>",
}


class BuiltEntries:
    """The `output/entries` table, overwritten by full builds and upserted by site in partial ones.

    A site may have no entries, so `output/built_sites` tracks which sites have been built, and with
    which settings and extensions. Once the table exists, every job that publishes to this output
    keeps it in sync with the published files, so publishing from it never reverts an edit.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._entries = Table(spark, f"{output}/entries", key=["site_id"])
        self._sites = Table(spark, f"{output}/built_sites", key=["site_id"])

    def read(self) -> DataFrame:
        """Read all stored entries."""
        return self._entries.read()

    def exists(self) -> bool:
        """Return whether a build has been stored."""
        return self._sites.exists()

    def replace(self, entries: DataFrame, settings: DataFrame) -> DataFrame:
        """Overwrite the table with a full build and return the written entries."""
        written = self._entries.replace(entries.select(PUBLISHABLE_COLUMNS))
        self._sites.replace(settings.select(*_BUILT_SITES_SCHEMA))
        return written

    def update(
        self, entries: DataFrame, settings: DataFrame, site_ids: DataFrame
    ) -> DataFrame:
        """Upsert a partial build of `site_ids`. Those absent from `settings` are deleted."""
        written = self._entries.upsert(
            entries.select(PUBLISHABLE_COLUMNS), clear=site_ids
        )
        self._sites.upsert(settings.select(*_BUILT_SITES_SCHEMA), clear=site_ids)
        return written

    def invalidate(self, site_ids: DataFrame) -> None:
        """Mark the entries of `site_ids` as `outdated` until they are rebuilt."""
        if self.exists():
            distinct_ids = site_ids.select("site_id").distinct()
            stale_sites = self.covered().join(distinct_ids, "site_id", "left_semi")
            self._sites.upsert(
                stale_sites.withColumn("settings_digest", lit(None).cast("long"))
            )

    def covered(self) -> DataFrame:
        """Return the built sites with their build-time `settings_digest` and `extensions`."""
        sites = self._sites.read(if_absent=_BUILT_SITES_SCHEMA)
        if "extensions" in sites.columns:
            return sites
        return sites.withColumn(
            "extensions", lit(None).cast(_BUILT_SITES_SCHEMA["extensions"])
        )

    def outdated(self, settings: DataFrame) -> DataFrame:
        """Return the ids of built sites that were deleted or invalidated, or have new settings.

        Extensions are compared only if `settings` has an `extensions` column.
        """
        join_keys = [name for name in _BUILT_SITES_SCHEMA if name in settings.columns]
        return self.covered().join(settings, join_keys, "left_anti").select("site_id")

    def missing(self, settings: DataFrame) -> DataFrame:
        """Return the ids of the sites in `settings` that have not been built."""
        return settings.join(self.covered(), "site_id", "left_anti").select("site_id")


def extended_entries(
    content: Content, as_of: date, extensions: Sequence[Extension], output: str
) -> DataFrame:
    """Build with the extensions, and update these sites' rows in `output/extension_failures`."""
    failures_table = Table(
        content.sites.sparkSession, f"{output}/extension_failures", key=["site_id"]
    )
    if not extensions:
        failures_table.clear(content.sites)
        return build_entries(content, as_of)
    entries, failures = build_with_extensions(content, as_of, extensions)
    failures_table.upsert(failures, clear=content.sites)
    return entries


def build_sitemap(
    spark: SparkSession, source: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Build every open site's entries: URL, last modified date, change frequency and priority.

    Each site uses its own settings, and those saved in `output` take precedence. The result
    overwrites the `output/entries` table, which also stores each entry's position and format so
    that `write_sitemaps` can publish from it.
    """
    return run_extension_hooks(spark, source, as_of, output, extensions=())


def build_from_catalog(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run `load_catalog`, into a new database by default, then `build_sitemap` on its tables."""
    output = resolve_output_folder(spark, output)
    database = database or f"waymark_{uuid.uuid4().hex}"
    load_catalog(spark, source, output, database)
    return build_sitemap(spark, CATALOG_SOURCE + database, as_of, output)


def run_extension_hooks(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    extensions: Sequence[Extension] = BUNDLED_EXTENSIONS,
) -> DataFrame:
    """Build the sitemaps with the URLs, page sizes and URL rewrites supplied by extension hooks.

    The result overwrites `output/entries`. If an extension fails for a site, that site is built
    without it and recorded in `output/extension_failures`.
    """
    output = resolve_output_folder(spark, output)
    with scratch_scope():
        content = with_extensions(read_content(spark, source, output), extensions)
        entries = extended_entries(content, as_of, extensions, output)
        return (
            BuiltEntries(spark, output)
            .replace(entries, content.settings)
            .select(ENTRY_COLUMNS)
        )


def extension_entries(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    extensions: Sequence[Extension] = FEED_EXTENSIONS,
) -> DataFrame:
    """List the URLs that each extension would add, for review before publishing."""
    content = with_extensions(read_content(spark, source), extensions)
    urls_by_extension = [("", content.extra_entries.limit(0))]
    urls_by_extension += (
        (ext.name, ext(content, as_of).entries) for ext in map(Installed.of, extensions)
    )
    return union_all(
        extra_entries(urls, content.settings).select(
            "site_id", lit(name).alias("extension"), *URL_FIELDS
        )
        for name, urls in urls_by_extension
        if urls is not None
    )


def lite_version(loc: Column) -> Column:
    """Return the URL of a page's lightweight version by appending a `lite/` path segment."""
    return concat(loc, when(loc.endswith("/"), "lite/").otherwise("/lite/"))


def rewrite_locs(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    rewrite: UrlRewriter = lite_version,
) -> DataFrame:
    """Build the sitemaps, applying `rewrite` to item permalinks and static blog page URLs.

    A blog's pagination URLs are derived from its rewritten URL. Other listings and extra entries
    are unchanged.
    """
    entries = build_entries(read_content(spark, source), as_of, rewrite)
    return entries.selectExpr(*ENTRY_KEY, "loc", "rewritten")


def order_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Number each site's entries in a deterministic document order, regardless of site size."""
    entries = build_entries(read_content(spark, source), as_of)
    ordered = documents.order_entries(
        entries, "section", "entity_key", "page_no", "loc"
    )
    return ordered.drop("group_size")


def render_urls(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Render each entry of the non-mobile sites as an XML-escaped `<url>` element."""
    entries = build_entries(read_content(spark, source), as_of).where(
        "NOT mobile_sitemap"
    )
    return documents.render(entries).selectExpr(*ENTRY_KEY, "element")


def render_mobile_urls(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Render each entry of the mobile-only sites in the mobile sitemap format."""
    content = read_content(spark, source)
    entries = build_entries(
        content.for_sites(content.sites.where("mobile_sitemap")), as_of
    )
    return documents.render(entries).selectExpr(*ENTRY_KEY, "element")


def sitemap_documents(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    layout: SitemapLayout = SitemapLayout(),
) -> DataFrame:
    """Aggregate each site's entries into XML documents. A closed site gets an empty document."""
    content = read_content(spark, source)
    sites = content.settings.select("site_id", "debug", "mobile_sitemap")
    sitemaps = documents.sitemap_documents(build_entries(content, as_of), sites, layout)
    return sitemaps.select("site_id", "shard", "n_urls", "document")
