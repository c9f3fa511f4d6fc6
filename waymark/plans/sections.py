"""Jobs that each build one sitemap section, with the statistics each entry is derived from."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waymark.defaults import AS_OF
from waymark.operators import entries
from waymark.operators.entries import ENTRY_COLUMNS, HAS_LOC, URL_FIELDS
from waymark.operators.listings import ARCHIVE_GRANULARITIES, PERIOD_START
from waymark.operators.pagination import paginate
from waymark.sources.content import read_content, read_settings
from waymark.sources.export import read_table
from waymark.storage.scratch import resolve_output_folder
from waymark.storage.tables import Table

_ITEM_FIELDS = ["loc", "lastmod", "interval_days", "changefreq", "priority"]
_LISTING_FIELDS = [*_ITEM_FIELDS, "num_posts"]


def home_entries(spark: SparkSession, source: str) -> DataFrame:
    """List the home URL of each public site that has a static front page."""
    return entries.home_entries(read_content(spark, source)).select(
        "site_id", *URL_FIELDS
    )


def blog_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List each public site's post index, with its last modified date and posting rate."""
    blogs = entries.listing_entries(read_content(spark, source), as_of, ["blog"])
    return blogs.selectExpr("site_id", *_LISTING_FIELDS)


def page_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List each public site's pages, with change frequency and a page-tree-based priority."""
    pages = entries.item_entries(read_content(spark, source), as_of, ["page"])
    return pages.selectExpr("site_id", "entity_id AS post_id", *_ITEM_FIELDS)


def post_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List the post URLs to crawl, with their last modified date and change frequency."""
    posts = entries.item_entries(read_content(spark, source), as_of, ["post"])
    return posts.selectExpr("site_id", "entity_id AS post_id", *_ITEM_FIELDS)


def custom_post_entries(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    exclude_types: Sequence[str] = (),
) -> DataFrame:
    """List the items of each public site's public custom post types, except `exclude_types`."""
    content = read_content(spark, source)
    items = entries.item_entries(
        content, as_of, ["custom"], exclude_types=exclude_types
    )
    return items.selectExpr(
        "site_id", "entity_id AS post_id", "sort_name AS post_type", *_ITEM_FIELDS
    )


def category_entries(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """List the categories that a site counts as non-empty, excluding its main category."""
    categories = entries.listing_entries(
        read_content(spark, source), as_of, ["category"]
    )
    return categories.selectExpr("site_id", "entity_id AS term_id", *_LISTING_FIELDS)


def tag_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List the tags that a site counts as non-empty, with last modified date and posting rate."""
    tags = entries.listing_entries(read_content(spark, source), as_of, ["tag"])
    return tags.selectExpr("site_id", "entity_id AS term_id", *_LISTING_FIELDS)


def author_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List the pages of authors with a visible post, or of all authors if the site enables that."""
    authors = entries.listing_entries(read_content(spark, source), as_of, ["author"])
    return authors.selectExpr("site_id", "entity_id AS user_id", *_LISTING_FIELDS)


def archive_entries(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """List each public site's year, month and day archives, treating old periods as static."""
    archives = entries.listing_entries(
        read_content(spark, source), as_of, list(ARCHIVE_GRANULARITIES)
    )
    return archives.selectExpr(
        "site_id", "section", f"{PERIOD_START} AS period_start", *_LISTING_FIELDS
    )


def paginate_listings(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """List the second and later pages of multi-page listings, for sites with pagination enabled."""
    content = read_content(spark, source)
    paginated_content = content.for_sites(content.sites.where("paged"))
    pages = paginate(
        entries.listing_entries(paginated_content, as_of).where("n_pages > 1")
    )
    return pages.where("page_no > 1").selectExpr(*ENTRY_COLUMNS)


def append_entries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the URLs added by extensions, converting numeric change intervals to labels.

    Rows without a URL are quarantined in `output/extras_without_loc`.
    """
    raw_extras = read_table(spark, source, "extra_entries")
    quarantine_table = Table(
        spark, f"{resolve_output_folder(spark, output)}/extras_without_loc"
    )
    quarantine_table.replace(raw_extras.where(f"NOT {HAS_LOC}"))
    extra_entries = entries.extra_entries(raw_extras, read_settings(spark, source))
    return extra_entries.select("site_id", *URL_FIELDS)
