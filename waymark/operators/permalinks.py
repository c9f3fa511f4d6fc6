"""Build absolute item URLs from each site's permalink structure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from waymark.functions.links import post_loc
from waymark.functions.predicates import IS_ITEM
from waymark.operators.joins import join_sites
from waymark.operators.pages import resolve_page_paths
from waymark.operators.visibility import ITEM_KEY


def with_permalinks(items: DataFrame, paths: DataFrame | None) -> DataFrame:
    """Add `loc` to items that are already joined with their site's settings.

    `paths` is the result of `resolve_page_paths`, or None if `items` contains no pages or already
    has a `path` column.
    """
    loc = when(expr("post_type = 'post'"), post_loc())
    if paths is not None:
        items = items.join(paths.selectExpr(*ITEM_KEY, "path"), ITEM_KEY, "left")
    if "path" in items.columns:
        loc = loc.when(expr("post_type = 'page'"), expr("base || path"))
    default_loc = expr("concat(base, '/', post_type, '/', post_name, '/')")
    return items.withColumn("loc", loc.otherwise(default_loc)).drop("path")


def item_permalinks(
    posts: DataFrame, settings: DataFrame, paths: DataFrame | None = None
) -> DataFrame:
    """Return all items of known sites, regardless of status, with their site settings and `loc`.

    If `posts` is a subset, pass the result of `resolve_page_paths` on the full table as `paths`.
    """
    items = join_sites(posts.where(IS_ITEM), settings, "post_id")
    return with_permalinks(items, resolve_page_paths(posts) if paths is None else paths)
