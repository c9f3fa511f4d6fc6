"""Diagnostic jobs that run individual build steps to show how an item or listing is processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waymark.defaults import AS_OF
from waymark.operators import listings, pages, permalinks, revisions, visibility
from waymark.operators.joins import join_sites, union_all
from waymark.operators.visibility import ITEM_KEY, filter_visible_items
from waymark.sources.content import read_content, read_settings
from waymark.sources.export import read_table


def visible_content(spark: SparkSession, source: str) -> DataFrame:
    """Select the content visible to crawlers: published, unprotected items of open sites."""
    items = filter_visible_items(read_table(spark, source, "posts"))
    return visibility.filter_public_content(
        items, read_settings(spark, source), "post_id"
    ).selectExpr(
        *ITEM_KEY,
        "post_type",
        "post_parent",
        "post_author",
        "post_name",
        "post_date",
        "modified_on AS lastmod",
    )


def exclude_by_meta(spark: SparkSession, source: str) -> DataFrame:
    """Return the visible items that are neither redirected nor hidden by their post metadata.

    `spared` flags hidden items that are retained by an override. Overrides never apply to
    redirects.
    """
    items = filter_visible_items(read_table(spark, source, "posts"))
    included_items = visibility.exclude_by_meta(
        items, read_table(spark, source, "postmeta")
    )
    return included_items.select(*ITEM_KEY, "post_type", "spared")


def exclude_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the visible items of known sites that are not on the site's manual exclusion list."""
    settings = read_settings(spark, source)
    items = filter_visible_items(read_table(spark, source, "posts"))
    known_site_items = join_sites(
        items, settings.select("site_id"), "post_id", how="left_semi"
    )
    return visibility.exclude_ids(known_site_items, settings).select(
        *ITEM_KEY, "post_type"
    )


def exclusion_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's exclusion reason, or 'listed' if it is in its site's sitemap."""
    return visibility.explain_items(read_content(spark, source)).select(
        *ITEM_KEY, "reason"
    )


def recent_revisions(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Join visible items to the past year's revisions, excluding edits soon after publication."""
    posts = read_table(spark, source, "posts")
    return revisions.recent_revisions(filter_visible_items(posts), posts, as_of)


def revision_cadence(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each visible item's edit interval and change-frequency label."""
    posts = read_table(spark, source, "posts")
    cadence = revisions.revision_cadence(filter_visible_items(posts), posts, as_of)
    return cadence.select(*ITEM_KEY, "revision_days", "interval_days", "changefreq")


def page_priority(spark: SparkSession, source: str) -> DataFrame:
    """Assign priorities to visible pages, ranking nested leaf pages above root and parent pages."""
    posts = read_table(spark, source, "posts")
    prioritized_pages = pages.with_page_priority(
        filter_visible_items(posts, "page"), posts
    )
    return prioritized_pages.select(*ITEM_KEY, "n_children", "priority")


def item_permalinks(spark: SparkSession, source: str) -> DataFrame:
    """Build the absolute URL of every item, of any status, from its site's permalink structure."""
    posts = read_table(spark, source, "posts")
    return permalinks.item_permalinks(posts, read_settings(spark, source)).select(
        *ITEM_KEY, "loc"
    )


def term_posts(spark: SparkSession, source: str) -> DataFrame:
    """Join each category and tag to the visible posts assigned directly to it."""
    return listings.term_posts(read_content(spark, source))


def listing_stats(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Compute post stats for every site, author, category and tag, even if empty or disabled."""
    content = read_content(spark, source)
    terms = content.term_taxonomy.where(listings.IS_LISTED_TAXONOMY).selectExpr(
        "site_id",
        "taxonomy AS kind",
        f"{listings.TERM_SECTION} AS section",
        "term_id AS entity_id",
    )
    all_listings = union_all(
        [
            content.sites.selectExpr(
                "site_id", "'site' AS kind", "'blog' AS section", "0L AS entity_id"
            ),
            content.site_users.selectExpr(
                "site_id",
                "'author' AS kind",
                "'author' AS section",
                "user_id AS entity_id",
            ),
            terms.distinct(),
        ]
    )
    posts = listings.listing_posts(content, ["blog", "author", "category", "tag"])
    return (
        all_listings.join(listings.listing_stats(posts), listings.LISTING_KEY, "left")
        .transform(listings.with_posting_rate, as_of)
        .selectExpr(
            "site_id",
            "kind",
            "entity_id AS group_id",
            "num_posts",
            "lastmod",
            "interval_days",
        )
    )
