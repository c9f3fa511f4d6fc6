"""Jobs that analyze a site's graphs: page trees, category trees, redirects and term links."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waymark.defaults import AS_OF
from waymark.functions.predicates import IS_VISIBLE
from waymark.operators import pages
from waymark.operators.centrality import BASE_SCORE, compute_post_scores
from waymark.operators.joins import join_lookup, join_sites
from waymark.operators.listings import (
    LISTING_KEY,
    listing_stats,
    term_posts,
    with_posting_rate,
)
from waymark.operators.overlap import find_overlapping_pairs
from waymark.operators.permalinks import item_permalinks
from waymark.operators.running import Extreme, running_extremes
from waymark.operators.visibility import (
    ITEM_KEY,
    REDIRECT_META_KEY,
    select_listed_items,
    filter_visible_items,
)
from waymark.operators.walks import (
    find_cycle_members,
    cycles,
    traverse_links,
    transitive_closure,
    aggregate_subtrees,
)
from waymark.sources.content import read_content
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize

_NODE_KEY = ["site_id", "id"]


def page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each page's path from its ancestors, and report how the traversal terminates."""
    return pages.resolve_page_paths(read_table(spark, source, "posts"))


def page_tree_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Report each cycle in the page trees, and how many pages it disconnects from a root."""
    nodes = pages.build_page_nodes(
        read_table(spark, source, "posts"), f"{IS_VISIBLE} AS visible"
    )
    return (
        cycles(materialize(nodes, "nodes"))
        .groupBy("site_id", "cycle_id")
        .agg(
            expr("max(cycle_length) AS cycle_length"),
            expr("count(*) - max(cycle_length) AS n_below"),
            expr("count_if(visible) AS n_visible"),
        )
    )


def page_subtree_stats(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate page counts, height and last modified date over each page's subtree."""
    nodes = pages.build_page_nodes(
        read_table(spark, source, "posts"),
        "1L AS n_pages",
        f"if({IS_VISIBLE}, 1L, 0L) AS n_visible",
        "0L AS height",
        f"if({IS_VISIBLE}, CAST(post_modified AS DATE), NULL) AS lastmod",
    )
    nodes = materialize(nodes, "nodes")
    cycle_members = find_cycle_members(nodes)
    # Treat cycle members as roots first, then combine their subtree aggregates across each cycle.
    forest = nodes.join(cycle_members, _NODE_KEY, "left").withColumn(
        "next_id", expr("if(cycle_id IS NULL, next_id, NULL)")
    )
    aggregations = {"n_pages": "sum", "n_visible": "sum", "lastmod": "max"}
    subtrees = aggregate_subtrees(
        forest, aggregations | {"height": "max"}, distance="height"
    )
    return (
        subtrees.join(cycle_members, _NODE_KEY, "left_anti")
        .unionByName(
            _aggregate_over_cycles(
                subtrees.join(cycle_members, _NODE_KEY), aggregations
            )
        )
        .selectExpr(
            "site_id", "id AS post_id", "n_pages", "n_visible", "INT(height)", "lastmod"
        )
    )


def _aggregate_over_cycles(
    members: DataFrame, aggregations: Mapping[str, str]
) -> DataFrame:
    """Return each member with its cycle's aggregates and the length of the longest path to it."""
    cycle_key = ["site_id", "cycle_id"]
    running_maxima = {
        f"lead_{side}": Extreme("max", "height - place", side)
        for side in ("before", "after")
    }
    heights = running_extremes(
        members, cycle_key, ["place"], running_maxima
    ).selectExpr(
        *cycle_key,
        "id",
        "greatest(height, place + lead_before, place + cycle_length + lead_after) AS height",
    )
    cycle_totals = members.groupBy(cycle_key).agg(
        *(
            expr(f"{function}({name}) AS {name}")
            for name, function in aggregations.items()
        )
    )
    return join_lookup(
        heights, materialize(cycle_totals, "cycles"), cycle_key, ["id"]
    ).drop("cycle_id")


def pages_under_hidden_ancestors(spark: SparkSession, source: str) -> DataFrame:
    """Find listed pages whose URL exposes the slug of a draft, trashed or protected ancestor."""
    content = read_content(spark, source)
    hidden_sql = f"if({IS_VISIBLE}, NULL, struct(post_id, post_status)) AS hidden"
    nodes = materialize(pages.build_page_nodes(content.posts, hidden_sql), "nodes")
    nodes = materialize(
        nodes.join(find_cycle_members(nodes), _NODE_KEY, "left"), "nodes"
    )
    # A traversal may repeat a cycle several times, so count each cycle's hidden pages separately.
    cycle_hidden_counts = (
        nodes.where("cycle_id IS NOT NULL")
        .groupBy("site_id", col("cycle_id").alias("low_id"))
        .agg(expr("count(hidden) AS n_in_cycle"))
    )
    initial_state = nodes.selectExpr(
        *_NODE_KEY,
        "next_id",
        "hidden",
        "1 AS n_met",
        "if(hidden IS NULL, NULL, 0) AS steps_up",
        "if(hidden IS NULL OR cycle_id IS NOT NULL, 0, 1) AS n_hidden",
    )
    combine_exprs = {
        "hidden": "coalesce(hidden, ahead_hidden)",
        "n_met": "n_met + ahead_n_met",
        "steps_up": "coalesce(steps_up, n_met + ahead_steps_up)",
        "n_hidden": "n_hidden + ahead_n_hidden",
    }
    affected_pages = traverse_links(initial_state, combine_exprs).where("steps_up > 0")
    return (
        join_lookup(
            affected_pages, cycle_hidden_counts, ["site_id", "low_id"], ["id"], "left"
        )
        .selectExpr(
            "site_id",
            "id AS post_id",
            "hidden.post_id AS ancestor_id",
            "hidden.post_status AS ancestor_status",
            "steps_up",
            "INT(n_hidden + coalesce(n_in_cycle, 0)) AS n_hidden",
        )
        .join(select_listed_items(content, ["page"]), ITEM_KEY, "left_semi")
    )


def category_rollup(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate post statistics over each category and its descendants, deduplicating posts."""
    content = read_content(spark, source)
    categories = content.term_taxonomy.where("taxonomy = 'category'")
    self_edges = categories.selectExpr("site_id", "term_id AS id", "term_id AS next_id")
    parent_edges = (
        categories.where("parent_term_id <> 0")
        .selectExpr("site_id", "term_id AS id", "parent_term_id AS next_id")
        .join(self_edges, ["site_id", "next_id"], "left_semi")
    )
    category_closure = transitive_closure(
        parent_edges.unionByName(self_edges)
    ).selectExpr(
        "site_id", "id AS term_id", "'category' AS section", "next_id AS entity_id"
    )
    category_posts = materialize(
        term_posts(content).where("taxonomy = 'category'"), "category-posts"
    )
    subtree_posts = (
        join_lookup(
            category_posts, category_closure, ["site_id", "term_id"], ["post_id"]
        )
        .select(*LISTING_KEY, "post_id", "published_on", "modified_on")
        .distinct()
    )
    return (
        category_closure.groupBy(LISTING_KEY)
        .agg(expr("count(*) AS n_categories"))
        .join(listing_stats(subtree_posts), LISTING_KEY, "left")
        .transform(with_posting_rate, as_of)
        .selectExpr(
            "site_id",
            "entity_id AS term_id",
            "n_categories",
            "num_posts",
            "lastmod",
            "interval_days",
        )
    )


def redirect_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each item's redirect chain, classifying the outcome as 'item', 'outside' or 'loop'."""
    content = read_content(spark, source)
    items = item_permalinks(content.posts, content.settings).select(*ITEM_KEY, "loc")
    post_ids_by_url = items.groupBy("site_id", col("loc").alias("target")).agg(
        expr("min(post_id) AS next_id")
    )
    redirects = (
        content.postmeta.where(f"meta_key = '{REDIRECT_META_KEY}' AND meta_value <> ''")
        .groupBy(ITEM_KEY)
        .agg(expr("min(meta_value) AS target"))
        .join(items, ITEM_KEY, "left_semi")
    )
    edges = redirects.join(
        materialize(post_ids_by_url, "owners"), ["site_id", "target"], "left"
    ).selectExpr(
        "site_id",
        "post_id AS id",
        "next_id",
        "1 AS hops",
        "target",
        "next_id AS reached",
    )
    combine_exprs = {
        "hops": "hops + ahead_hops",
        "target": "ahead_target",
        "reached": "ahead_reached",
    }
    # Only redirected items are nodes, so a dangling edge points to an item that does not redirect.
    return traverse_links(materialize(edges, "nodes"), combine_exprs).selectExpr(
        "site_id",
        "id AS post_id",
        "decode(ending, 'cycle', 'loop', 'orphan', 'item', 'root', 'outside') AS outcome",
        "if(ending = 'cycle', NULL, hops) AS hops",
        "if(ending = 'cycle', NULL, target) AS final_url",
        "if(ending = 'cycle', NULL, reached) AS final_post_id",
    )


def post_link_weights(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Weight posts by their centrality in the site's graph of posts, categories and tags.

    `weight` is normalized by the site's maximum score, so it can replace the fixed post priority.
    """
    content = read_content(spark, source)
    scores = materialize(
        filter_visible_items(content.posts, "post")
        .select(ITEM_KEY)
        .join(compute_post_scores(term_posts(content), iterations), ITEM_KEY, "left")
        .fillna({"n_links": 0, "score": BASE_SCORE}),
        "scores",
    )
    max_scores = scores.groupBy("site_id").agg(expr("max(score) AS best"))
    return join_sites(scores, max_scores, "post_id").selectExpr(
        *scores.columns, "score / best AS weight"
    )


def overlapping_listings(
    spark: SparkSession, source: str, min_overlap: float = 0.8, min_posts: int = 3
) -> DataFrame:
    """Find a site's categories and tags with near-duplicate post sets, with no false negatives."""
    return find_overlapping_pairs(
        term_posts(read_content(spark, source)), min_overlap, min_posts
    )
