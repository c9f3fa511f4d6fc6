"""Listings are the pages that list posts: the blog index, categories, tags, authors and archives.

A listing is keyed by `site_id`, `section` and `entity_id`, which is a term id, a user id, the
period's start date in days since the Unix epoch, or 0 for the blog. This common key lets a single
aggregation compute statistics for all listings across all sites.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from waymark.functions.frequency import change_frequency
from waymark.functions.predicates import IS_ITEM
from waymark.functions.times import sql_date_literal
from waymark.operators.joins import join_lookup, union_all
from waymark.operators.pages import SitePages
from waymark.operators.permalinks import with_permalinks
from waymark.operators.visibility import (
    ITEM_KEY,
    exclude_ids,
    filter_public_content,
    filter_visible_items,
)
from waymark.sources.content import Content

LISTING_KEY = ["site_id", "section", "entity_id"]
TERM_KEY = ["site_id", "taxonomy", "term_id"]
IS_LISTED_TAXONOMY = "taxonomy IN ('category', 'post_tag')"
TERM_SECTION = "if(taxonomy = 'category', 'category', 'tag')"
PERIOD_START = "date_from_unix_date(CAST(entity_id AS INT))"


@dataclass(frozen=True)
class ArchiveGranularity:
    """A date archive granularity. Periods older than `live_days` are assumed not to change."""

    period_of_post: str
    date_length: int
    live_days: int


ARCHIVE_GRANULARITIES = {
    "archive_year": ArchiveGranularity(
        "trunc(published_on, 'year')", len("yyyy"), live_days=450
    ),
    "archive_month": ArchiveGranularity(
        "trunc(published_on, 'month')", len("yyyy-MM"), live_days=45
    ),
    "archive_day": ArchiveGranularity("published_on", len("yyyy-MM-dd"), live_days=10),
}


@dataclass(frozen=True)
class ListingRule:
    """A section's inclusion predicate and entry fields, as SQL over a listing and its settings."""

    listed_if: str
    loc: str
    priority: float
    entity_key: str = "CAST(entity_id AS STRING)"


LISTING_RULES = {
    "blog": ListingRule(
        "name IS NOT NULL AND num_posts > 0", "name", 0.8, entity_key="''"
    ),
    "category": ListingRule(
        "name IS NOT NULL AND inc_categories AND NOT entity_id <=> main_cat_id",
        "concat(base, '/category/', name, '/')",
        0.2,
    ),
    "tag": ListingRule(
        "name IS NOT NULL AND inc_tags", "concat(base, '/tag/', name, '/')", 0.2
    ),
    "author": ListingRule(
        "name IS NOT NULL AND inc_authors AND (num_posts > 0 OR empty_author)",
        "concat(base, '/author/', name, '/')",
        0.2,
    ),
} | {
    section: ListingRule(
        "inc_archives",
        f"concat(base, '/', replace(left(entity_key, {archive.date_length}), '-', '/'), '/')",
        0.1,
        entity_key=f"CAST({PERIOD_START} AS STRING)",
    )
    for section, archive in ARCHIVE_GRANULARITIES.items()
}
LISTING_SECTIONS = tuple(LISTING_RULES)

# SQL for the entity_id of listings that can be derived from a post's own columns, without a join.
_DIRECT_LISTING_ID_SQL = {"blog": "0L", "author": "post_author"} | {
    section: f"CAST(unix_date({archive.period_of_post}) AS BIGINT)"
    for section, archive in ARCHIVE_GRANULARITIES.items()
}


def term_posts(content: Content) -> DataFrame:
    """Return distinct pairs of a category or tag and a visible post assigned directly to it."""
    return (
        _term_assignments(content)
        .join(filter_visible_items(content.posts, "post"), ITEM_KEY)
        .selectExpr(*TERM_KEY, "post_id", "published_on", "modified_on")
        .distinct()
    )


def listing_posts(content: Content, sections: Sequence[str]) -> DataFrame:
    """Return one row per listing and visible post for the given sections, scanning posts once.

    Posts excluded from the sitemap still appear on their listings, so they are included here.
    """
    posts = filter_visible_items(content.posts, "post")
    direct_structs = (
        f"struct('{name}' AS section, {_DIRECT_LISTING_ID_SQL[name]} AS entity_id)"
        for name in sections
        if name in _DIRECT_LISTING_ID_SQL
    )
    listings_sql = f"array({', '.join(direct_structs)})"
    if {"category", "tag"} & set(sections):
        # Emit one row per distinct term, plus the null-term row that posts without terms also get.
        post_term_key = [*ITEM_KEY, "section", "entity_id"]
        terms = _to_term_listings(_term_assignments(content), sections, *ITEM_KEY)
        terms = terms.groupingSets([post_term_key, ITEM_KEY], *post_term_key).count()
        posts = posts.join(terms, ITEM_KEY, "left")
        listings_sql = (
            f"if(section IS NULL, {listings_sql}, array(struct(section, entity_id)))"
        )
    post_cols = ["site_id", "post_id", "published_on", "modified_on"]
    return posts.selectExpr(*post_cols, f"inline({listings_sql})").where(
        "entity_id IS NOT NULL"
    )


def listing_stats(posts: DataFrame) -> DataFrame:
    """Aggregate `listing_posts` into `num_posts`, `first_published` and `lastmod` per listing.

    A category's `lastmod` reflects only new posts; for other listings it also reflects edits.
    """
    return posts.groupBy(LISTING_KEY).agg(
        expr("count(*) AS num_posts"),
        expr("min(published_on) AS first_published"),
        expr("max(if(section = 'category', published_on, modified_on)) AS lastmod"),
    )


def with_posting_rate(listings: DataFrame, as_of: date) -> DataFrame:
    """Add `interval_days` (days per post) and `changefreq` to rows with `listing_stats` columns.

    Empty listings (null statistics) and archives older than `live_days` get an interval of 0.
    """
    as_of_sql = sql_date_literal(as_of)
    inactive_cases = " ".join(
        f"WHEN '{section}' THEN unix_date({as_of_sql}) - entity_id > {archive.live_days}"
        for section, archive in ARCHIVE_GRANULARITIES.items()
    )
    interval_sql = f"""CASE
        WHEN coalesce(num_posts, 0) = 0 OR CASE section {inactive_cases} END THEN 0D
        ELSE datediff({as_of_sql}, first_published) / num_posts END"""
    return listings.withColumns(
        {
            "num_posts": expr("coalesce(num_posts, 0)"),
            "interval_days": expr(interval_sql),
        }
    ).withColumn("changefreq", change_frequency(col("interval_days")))


def select_eligible_listings(
    content: Content, as_of: date, sections: Sequence[str], pages: SitePages
) -> DataFrame:
    """Return the listings eligible for the sitemap, with their entry fields and site settings.

    Only the blog section reads `pages`.
    """

    def case_by_section(get_rule_sql) -> Column:
        cases = " ".join(
            f"WHEN '{name}' THEN {get_rule_sql(LISTING_RULES[name])}"
            for name in sections
        )
        return expr(f"CASE section {cases} END")

    listings = listing_stats(listing_posts(content, sections))
    if name_dfs := _listing_names(content, sections, pages):
        listings = listings.join(union_all(name_dfs), LISTING_KEY, "full")
    else:
        listings = listings.selectExpr("*", "CAST(NULL AS STRING) AS name")
    return (
        filter_public_content(
            listings, content.settings, "entity_id", hot=content.hot_sites
        )
        .transform(with_posting_rate, as_of)
        .where(case_by_section(lambda rule: rule.listed_if))
        .withColumn("entity_key", case_by_section(lambda rule: rule.entity_key))
        .withColumns(
            {
                "loc": case_by_section(lambda rule: rule.loc),
                "priority": case_by_section(lambda rule: f"{rule.priority}D"),
            }
        )
    )


def _listing_names(
    content: Content, sections: Sequence[str], pages: SitePages
) -> list[DataFrame]:
    """Return the `name` of each listing that has a page: its slug, or the full URL for a blog."""
    name_dfs = []
    if "blog" in sections:
        blogs = _blog_locs(content, pages)
        name_dfs.append(
            blogs.selectExpr(
                "site_id", "'blog' AS section", "0L AS entity_id", "loc AS name"
            )
        )
    if {"category", "tag"} & set(sections):
        used_terms = content.term_taxonomy.where(
            f"{IS_LISTED_TAXONOMY} AND term_count > 0"
        )
        terms = used_terms.join(content.terms, ["site_id", "term_id"])
        name_dfs.append(
            _to_term_listings(terms, sections, "site_id", "slug AS name").distinct()
        )
    if "author" in sections:
        name_dfs.append(
            content.site_users.where("is_author").selectExpr(
                "site_id",
                "'author' AS section",
                "user_id AS entity_id",
                "user_nicename AS name",
            )
        )
    return name_dfs


def _blog_locs(content: Content, pages: SitePages) -> DataFrame:
    """Return each site's blog index URL. Sites with a front page but no blog page have none."""
    settings = content.settings
    home_page_blogs = settings.where("blog_page_id = 0 AND front_page_id = 0")
    blog_pages = (
        settings.where("blog_page_id <> 0")
        .selectExpr("site_id", "blog_page_id AS post_id", "base", "link_shape")
        .transform(exclude_ids, settings)
        .join(pages.with_special.where(IS_ITEM), ITEM_KEY)
        .transform(with_permalinks, pages.paths)
    )
    return home_page_blogs.selectExpr("site_id", "base || '/' AS loc").unionByName(
        blog_pages.selectExpr("site_id", "loc")
    )


def _term_assignments(content: Content) -> DataFrame:
    """Return the category and tag assignments for items of any post type."""
    join_key = ["site_id", "term_taxonomy_id"]
    terms = content.term_taxonomy.where(IS_LISTED_TAXONOMY).select(
        *join_key, "taxonomy", "term_id"
    )
    assignments = content.term_relationships.withColumnRenamed("object_id", "post_id")
    return join_lookup(assignments, terms, join_key, ["post_id"])


def _to_term_listings(
    df: DataFrame, sections: Sequence[str], *columns: str
) -> DataFrame:
    return df.selectExpr(
        *columns, f"{TERM_SECTION} AS section", "term_id AS entity_id"
    ).where(col("section").isin(*sections))
