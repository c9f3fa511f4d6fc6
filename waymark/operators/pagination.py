"""Pagination of listings that span multiple pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymark.operators.joins import join_lookup

PAGE_SIZE_COLUMNS = ["site_id", "section", "entity_key", "posts_per_page"]
LATER_BLOG_PAGE_PRIORITY = 0.4

# A listing can have millions of pages, so cap how many a task generates at a time.
PAGES_PER_CHUNK = 10_000


def with_page_count(
    listings: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Add `n_pages`, the number of a listing's pages to include in the sitemap.

    The page size falls back from listing to section to site; 0 or less means a single page. If a
    site stores several sizes for the same target, the last one is used. `overrides`
    (`PAGE_SIZE_COLUMNS` and `precedence`) take priority over stored sizes for the same target.
    """

    def stored_size_sql(target_filter: str) -> str:
        predicate = (
            f"s.section = section AND {target_filter} AND s.posts_per_page IS NOT NULL"
        )
        return (
            f"try_element_at(filter(page_sizes, s -> {predicate}), -1).posts_per_page"
        )

    listing_size = stored_size_sql("s.entity_key = entity_key")
    section_size = stored_size_sql("s.entity_key IS NULL")
    if overrides is not None:
        listings = _with_page_size_overrides(listings, overrides)
        listing_size = f"own_size, {listing_size}"
        section_size = f"section_size, {section_size}"
    page_count = f"ceil(try_divide(num_posts, coalesce({listing_size}, {section_size}, posts_per_page)))"
    return listings.selectExpr(
        "*", f"if(paged, CAST(greatest({page_count}, 1) AS INT), 1) AS n_pages"
    )


def paginate(listings: DataFrame) -> DataFrame:
    """Expand each listing's entry into one entry per page, from 1 to `n_pages`."""
    chunk_end = f"least(run_start + {PAGES_PER_CHUNK - 1}, n_pages)"
    is_later_blog_page = "page_no > 1 AND section = 'blog'"
    return (
        listings.withColumn(
            "run_start", expr(f"explode(sequence(1, n_pages, {PAGES_PER_CHUNK}))")
        )
        .repartition("site_id", "entity_id", "run_start")
        .withColumn("page_no", expr(f"explode(sequence(run_start, {chunk_end}))"))
        .withColumns(
            {
                "loc": expr("if(page_no > 1, concat(loc, 'page/', page_no, '/'), loc)"),
                "priority": expr(
                    f"if({is_later_blog_page}, {LATER_BLOG_PAGE_PRIORITY}D, priority)"
                ),
            }
        )
        .drop("run_start")
    )


def _with_page_size_overrides(listings: DataFrame, overrides: DataFrame) -> DataFrame:
    section_key = PAGE_SIZE_COLUMNS[:2]
    listing_key = PAGE_SIZE_COLUMNS[:3]
    sizes = (
        overrides.where("posts_per_page IS NOT NULL")
        .groupBy(listing_key)
        .agg(expr("max((precedence, posts_per_page)).posts_per_page AS size"))
    )
    section_sizes = sizes.where("entity_key IS NULL").selectExpr(
        *section_key, "size AS section_size"
    )
    return join_lookup(
        listings, section_sizes, section_key, ["entity_key"], "left"
    ).join(sizes.selectExpr(*listing_key, "size AS own_size"), listing_key, "left")
