"""Build sitemap entries for all sites at once, with one row per listed URL.

In addition to `ENTRY_COLUMNS`, every entry has these columns for downstream steps:

- `entity_id`, `sort_name`, `sort_parent`: sort keys within the section;
- `mobile_sitemap`: whether the site uses the mobile sitemap format;
- `interval_days` and `num_posts`: the statistics behind the change frequency, if available;
- `is_permalink` and `rewritten`: whether a custom URL rewrite applies, and whether it changed the URL;
- `extensions`: the names of the site's extensions, for entries that a rewrite may apply to.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from waymark.functions.frequency import label_if_numeric
from waymark.operators.joins import union_all
from waymark.operators.listings import LISTING_SECTIONS, select_eligible_listings
from waymark.operators.pages import SitePages, with_page_priority
from waymark.operators.pagination import paginate, with_page_count
from waymark.operators.permalinks import with_permalinks
from waymark.operators.revisions import revision_cadence
from waymark.operators.visibility import (
    ITEM_KEY,
    ITEM_SECTIONS,
    select_listed_items,
    filter_public_content,
)
from waymark.session import run_concurrently
from waymark.sources.content import EMPTY_EXTENSIONS_EXPR, Content
from waymark.sources.export import conform_to_schema

UrlRewriter = Callable[[Column], Column]

# In document order.
SECTIONS = (
    "home",
    "blog",
    "page",
    "post",
    "custom",
    "category",
    "tag",
    "author",
    "archive_year",
    "archive_month",
    "archive_day",
    "extra",
)
ENTRY_KEY = ["site_id", "section", "entity_key", "page_no"]
URL_FIELDS = ["loc", "lastmod", "changefreq", "priority"]
ENTRY_COLUMNS = ENTRY_KEY + URL_FIELDS
PUBLISHABLE_COLUMNS = [
    *ENTRY_COLUMNS,
    "entity_id",
    "sort_name",
    "sort_parent",
    "mobile_sitemap",
]
HAS_LOC = "(loc IS NOT NULL AND loc <> '')"

HOME_PRIORITY = 0.8
POST_PRIORITY = 0.6

# Default SQL expressions for the optional columns that a section may omit.
_COLUMN_DEFAULTS = {
    "page_no": "1",
    "entity_id": "0L",
    "sort_name": "''",
    "sort_parent": "0L",
    "interval_days": "CAST(NULL AS DOUBLE)",
    "num_posts": "CAST(NULL AS BIGINT)",
    "n_pages": "1",
    "is_permalink": "false",
    "rewritten": "false",
    "extensions": EMPTY_EXTENSIONS_EXPR,
}


def build_entries(
    content: Content,
    as_of: date,
    rewrite: UrlRewriter | None = None,
    exclude_types: Sequence[str] = (),
    page_sizes: DataFrame | None = None,
) -> DataFrame:
    """Build all entries for every open site. URLs are not deduplicated.

    See `rewrite_locs`, `select_listed_items` and `with_page_count` for the optional arguments.
    """
    pages = SitePages(content)
    run_concurrently(
        pages.rows.sparkSession, [lambda: pages.paths, lambda: pages.with_special]
    )
    items = item_entries(content, as_of, ITEM_SECTIONS, pages, exclude_types)
    listings = listing_entries(content, as_of, LISTING_SECTIONS, pages, page_sizes)
    if rewrite is not None:
        items = rewrite_locs(items, rewrite)
        listings = rewrite_locs(listings, rewrite)
    extras = extra_entries(content.extra_entries, content.settings)
    homes = home_entries(content.with_tables(posts=pages.with_special))
    return union_all([homes, items, paginate(listings), extras])


def home_entries(content: Content) -> DataFrame:
    """Build the home entry of each open site with a static front page, using its modified date."""
    homes = content.settings.where("is_open AND front_page_id <> 0").selectExpr(
        "site_id", "front_page_id AS post_id", "base", "mobile_sitemap"
    )
    # Semi-join first to keep the full posts table off the outer join's build side.
    front_pages = content.posts.join(homes.select(ITEM_KEY), ITEM_KEY, "left_semi")
    return _to_entry_schema(
        homes.join(front_pages, ITEM_KEY, "left"),
        section="'home'",
        entity_key="''",
        loc="base || '/'",
        lastmod="CAST(post_modified AS DATE)",
        changefreq="'daily'",
        priority=f"{HOME_PRIORITY}D",
    )


def item_entries(
    content: Content,
    as_of: date,
    sections: Sequence[str] = ITEM_SECTIONS,
    pages: SitePages | None = None,
    exclude_types: Sequence[str] = (),
) -> DataFrame:
    """Build the entries for pages, posts and custom items in one pass over the posts.

    Pass `pages` to reuse the same `SitePages` across calls.
    """
    priority = f"{POST_PRIORITY}D"
    if "page" in sections:
        pages = pages or SitePages(content)
        priority = f"if(section = 'page', priority, {priority})"

    def enrich(items: DataFrame) -> DataFrame:
        items = revision_cadence(items, content.posts, as_of)
        if "page" not in sections:
            return items
        paths = pages.paths.select(*ITEM_KEY, "path")
        return with_page_priority(items, pages.rows).join(paths, ITEM_KEY, "left")

    return _to_entry_schema(
        with_permalinks(
            select_listed_items(content, sections, exclude_types, enrich), paths=None
        ),
        entity_key="CAST(post_id AS STRING)",
        lastmod="modified_on",
        priority=priority,
        entity_id="post_id",
        sort_name="post_type",
        sort_parent="post_parent",
        is_permalink="true",
    )


def listing_entries(
    content: Content,
    as_of: date,
    sections: Sequence[str] = LISTING_SECTIONS,
    pages: SitePages | None = None,
    page_sizes: DataFrame | None = None,
) -> DataFrame:
    """Build the first-page entry of each listing, with `n_pages` for `paginate`."""
    pages = pages or SitePages(content, "is_open AND blog_page_id <> 0")
    listings = select_eligible_listings(content, as_of, sections, pages)
    return _to_entry_schema(
        with_page_count(listings, page_sizes),
        sort_name="coalesce(name, '')",
        is_permalink="section = 'blog' AND blog_page_id <> 0",
    )


def extra_entries(extras: DataFrame, settings: DataFrame) -> DataFrame:
    """Build entries for URLs supplied by extensions. Only `site_id` and `loc` are required."""
    df = filter_public_content(
        conform_to_schema(extras, "extra_entries").where(HAS_LOC), settings, "loc"
    )
    return _to_entry_schema(
        df.withColumn("changefreq", label_if_numeric(col("changefreq"))),
        section="'extra'",
        entity_key="loc",
        priority="if(abs(priority) < double('inf'), priority, NULL)",
        sort_name="loc",
    )


def rewrite_locs(entries: DataFrame, rewrite: UrlRewriter) -> DataFrame:
    """Apply `rewrite` to item permalinks and static blog page URLs, before pagination.

    `rewrite` transforms a URL column using built-in functions or a pandas UDF. If it returns null,
    the original URL is kept.
    """
    new_loc = coalesce(when(col("is_permalink"), rewrite(col("loc"))), col("loc"))
    return (
        entries.withColumn("new_loc", new_loc)
        .withColumns(
            {"rewritten": expr("rewritten OR new_loc <> loc"), "loc": col("new_loc")}
        )
        .drop("new_loc")
    )


def _to_entry_schema(df: DataFrame, **exprs: str) -> DataFrame:
    """Project onto the entry schema, preferring `exprs` (SQL), then `df` columns, then defaults."""
    existing = df.columns
    exprs = {
        name: sql for name, sql in _COLUMN_DEFAULTS.items() if name not in existing
    } | exprs
    output_columns = dict.fromkeys([*PUBLISHABLE_COLUMNS, *_COLUMN_DEFAULTS])
    return df.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in output_columns)
    )
