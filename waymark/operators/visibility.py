"""Filters that determine which items are included in a sitemap."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymark.functions.predicates import IS_ITEM, IS_PAGE, IS_VISIBLE
from waymark.operators.joins import HotKeys, join_sites
from waymark.sources.content import Content

ITEM_KEY = ["site_id", "post_id"]
ITEM_SECTIONS = ("page", "post", "custom")

# Post meta keys that affect whether an item is listed. Only presence matters; values are ignored.
REDIRECT_META_KEY = "_redirect_url"
HIDE_META_KEY = "_widgets_exclude"
UNHIDE_META_KEY = "_widgets_exception"

_SECTION_SQL = "if(post_type IN ('page', 'post'), post_type, 'custom')"
_TYPE_IS_LISTED = """(
    post_type IN ('page', 'post')
    OR inc_custom_posts AND array_contains(custom_types, post_type))"""
_IS_SPECIAL_PAGE = (
    f"({IS_PAGE} AND post_id <> 0 AND post_id IN (front_page_id, blog_page_id))"
)


def filter_visible_items(posts: DataFrame, post_type: str | None = None) -> DataFrame:
    """Return published, unprotected items, with `published_on` and `modified_on` dates added."""
    items = posts.where(f"{IS_ITEM} AND {IS_VISIBLE}")
    if post_type is not None:
        items = items.where(col("post_type") == post_type)
    return items.selectExpr(
        "*",
        "CAST(post_date AS DATE) AS published_on",
        "CAST(post_modified AS DATE) AS modified_on",
    )


def filter_public_content(
    df: DataFrame,
    settings: DataFrame,
    *salt_cols: str,
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Keep the rows that belong to public sites, joined with their site's settings."""
    return join_sites(df, settings.where("is_open"), *salt_cols, hot=hot)


def get_meta_flags(postmeta: DataFrame) -> DataFrame:
    """Return one row per flagged item with `redirected`, `hidden` and `spared` (hide overridden)."""
    hide = f"bool_or(meta_key = '{HIDE_META_KEY}')"
    unhide = f"bool_or(meta_key = '{UNHIDE_META_KEY}')"
    return (
        postmeta.where(
            f"meta_key IN ('{REDIRECT_META_KEY}', '{HIDE_META_KEY}', '{UNHIDE_META_KEY}')"
        )
        .groupBy(ITEM_KEY)
        .agg(
            expr(f"bool_or(meta_key = '{REDIRECT_META_KEY}') AS redirected"),
            expr(f"{hide} AND NOT {unhide} AS hidden"),
            expr(f"{hide} AND {unhide} AS spared"),
        )
    )


def exclude_by_meta(items: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Drop redirected and hidden items, and add `spared`."""
    return (
        items.join(get_meta_flags(postmeta), ITEM_KEY, "left")
        .where("(redirected OR hidden) IS NOT TRUE")
        .withColumn("spared", expr("spared IS TRUE"))
        .drop("redirected", "hidden")
    )


def parse_excluded_ids(settings: DataFrame) -> DataFrame:
    """Parse the user-entered `exclude_pages` list into one row per site and id.

    Characters other than digits and commas are ignored.
    """
    tokens_sql = "split(regexp_replace(exclude_pages, '[^0-9,]', ''), ',')"
    ids_sql = (
        f"array_distinct(transform({tokens_sql}, field -> try_cast(field AS BIGINT)))"
    )
    return (
        settings.where("exclude_pages <> ''")
        .selectExpr("site_id", f"explode({ids_sql}) AS post_id")
        .where("post_id IS NOT NULL")
    )


def exclude_ids(items: DataFrame, settings: DataFrame) -> DataFrame:
    """Drop the items on their own site's exclusion list."""
    return items.join(parse_excluded_ids(settings), ITEM_KEY, "left_anti")


def select_listed_items(
    content: Content,
    sections: Sequence[str] = ITEM_SECTIONS,
    exclude_types: Sequence[str] = (),
    item_transform: Callable[[DataFrame], DataFrame] = lambda items: items,
) -> DataFrame:
    """Return the items eligible for the sitemap, with their `section` and their site's settings.

    `exclude_types` lists custom post types to exclude on every site. Settings are joined last, so
    that all joins on the item key reuse one partitioning, or the tables' bucketing. Put any
    additional joins on that key in `item_transform`.
    """
    items = (
        filter_visible_items(content.posts)
        .withColumn("section", expr(_SECTION_SQL))
        .where(col("section").isin(*sections))
    )
    if "custom" not in sections:
        items = items.where(col("post_type").isin(*sections))
    if exclude_types:
        items = items.where(
            (col("section") != "custom") | ~col("post_type").isin(*exclude_types)
        )
    items = item_transform(
        exclude_ids(exclude_by_meta(items, content.postmeta), content.settings)
    )
    items = filter_public_content(
        items, content.settings, "post_id", hot=content.hot_sites
    )
    return items.where(f"{_TYPE_IS_LISTED} AND NOT {_IS_SPECIAL_PAGE}")


def explain_items(content: Content) -> DataFrame:
    """Return every item with a `reason`: the first exclusion rule it matches, or 'listed'."""
    items = join_sites(
        content.posts.where(IS_ITEM), content.settings, "post_id", how="left"
    )
    excluded_ids = parse_excluded_ids(content.settings).selectExpr(
        "*", "true AS on_list"
    )
    reason_sql = f"""CASE
        WHEN is_open IS NULL THEN 'unknown_site'
        WHEN NOT is_open THEN 'private_site'
        WHEN NOT {_TYPE_IS_LISTED} THEN 'type_not_listed'
        WHEN NOT post_status <=> 'publish' THEN 'not_published'
        WHEN NOT {IS_VISIBLE} THEN 'protected'
        WHEN {_IS_SPECIAL_PAGE} THEN 'special_page'
        WHEN on_list THEN 'id_excluded'
        WHEN redirected THEN 'redirected'
        WHEN hidden THEN 'hidden'
        ELSE 'listed' END"""
    return (
        items.join(excluded_ids, ITEM_KEY, "left")
        .join(get_meta_flags(content.postmeta), ITEM_KEY, "left")
        .withColumn("reason", expr(reason_sql))
    )
