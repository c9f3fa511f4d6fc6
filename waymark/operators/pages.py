"""Page hierarchies: each page's ancestors, path and priority."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymark.functions.predicates import IS_PAGE
from waymark.operators.joins import join_sites
from waymark.operators.visibility import ITEM_KEY
from waymark.operators.walks import traverse_links
from waymark.sources.content import Content
from waymark.storage.scratch import materialize

# Root and parent pages are mostly navigational; nested leaf pages hold the content.
HUB_PRIORITY = 0.4
LEAF_PRIORITY = 0.8


class SitePages:
    """Lazily computed page data for a build, for the sites whose settings match `site_filter`."""

    def __init__(self, content: Content, site_filter: str = "is_open"):
        self._content = content
        self._sites = content.settings.where(site_filter)

    @cached_property
    def rows(self) -> DataFrame:
        """The selected sites' pages, regardless of status."""
        pages = self._content.posts.where(IS_PAGE)
        site_ids = self._sites.select("site_id")
        selected = join_sites(
            pages, site_ids, "post_id", how="left_semi", hot=self._content.hot_sites
        )
        return materialize(selected, "pages")

    @cached_property
    def with_special(self) -> DataFrame:
        """`rows`, plus the few posts of other types configured as a site's front or blog page."""
        special_ids_sql = "explode(array(front_page_id, blog_page_id)) AS post_id"
        special_ids = self._sites.selectExpr("site_id", special_ids_sql).where(
            "post_id <> 0"
        )
        missing_ids = materialize(
            special_ids.join(self.rows, ITEM_KEY, "left_anti"), "special-ids"
        )
        if missing_ids.isEmpty():
            return self.rows
        special_posts = self._content.part("posts", missing_ids).join(
            missing_ids, ITEM_KEY, "left_semi"
        )
        return self.rows.unionByName(materialize(special_posts, "special-posts"))

    @cached_property
    def paths(self) -> DataFrame:
        """The paths of `rows`, as returned by `resolve_page_paths`."""
        return _resolve_paths(_build_path_nodes(self.rows))


def build_page_nodes(posts: DataFrame, *columns: str) -> DataFrame:
    """Return pages of any status as graph nodes linked to their parent, plus `columns` (SQL)."""
    return posts.where(IS_PAGE).selectExpr(
        "site_id", "post_id AS id", "nullif(post_parent, 0) AS next_id", *columns
    )


def resolve_page_paths(posts: DataFrame) -> DataFrame:
    """Resolve each page's `path` through ancestors of any status, tolerating orphans and cycles.

    `depth` counts the distinct pages visited on the way up, and `top_id` is the last of them.
    `ending` is 'root', 'orphan' or 'cycle'.
    """
    return _resolve_paths(materialize(_build_path_nodes(posts), "nodes"))


def with_page_priority(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Add `n_children`, which counts protected and excluded children too, and `priority`."""
    child_counts = (
        posts.where(f"{IS_PAGE} AND post_status = 'publish' AND post_parent <> 0")
        .groupBy("site_id", expr("post_parent AS post_id"))
        .agg(expr("count(*) AS n_children"))
    )
    return pages.join(child_counts, ITEM_KEY, "left").withColumns(
        {
            "n_children": expr("coalesce(n_children, 0)"),
            "priority": expr(
                f"if(post_parent = 0 OR n_children > 0, {HUB_PRIORITY}D, {LEAF_PRIORITY}D)"
            ),
        }
    )


def _build_path_nodes(posts: DataFrame) -> DataFrame:
    return build_page_nodes(posts, "array(post_id) AS ids", "array(post_name) AS slugs")


def _resolve_paths(nodes: DataFrame) -> DataFrame:
    walks = traverse_links(
        nodes, {"ids": "ids || ahead_ids", "slugs": "slugs || ahead_slugs"}
    )
    depth_sql = "size(if(ending = 'cycle', array_distinct(ids), ids))"
    return walks.selectExpr("*", f"{depth_sql} AS depth").selectExpr(
        "site_id",
        "id AS post_id",
        "concat_ws('/', '', array_remove(reverse(slice(slugs, 1, depth)), ''), '') AS path",
        "depth",
        "element_at(ids, depth) AS top_id",
        "ending",
    )
