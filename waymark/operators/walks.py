"""Graph traversal to any depth, with cycle handling: page parents, category parents and redirects.

The operators use pointer jumping to multiply the distance covered in each pass, so the number of
shuffles is logarithmic in the length of the longest chain. Hot nodes that many walks pass through
are salted, even when the walks reach them only after several hops.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymark.operators.joins import (
    HotKeys,
    fits_broadcast,
    hot_keys,
    join_lookup,
    union_all,
)
from waymark.session import SKEW_JOIN_CONF, conf_unless_set
from waymark.storage.scratch import materialize

# With 5 hops, one pass covers chains of 6 nodes, two cover 36 and three 216.
HOPS_PER_PASS = 5
_HOP_KEY = ["site_id", "hop_id", "is_open"]
_VIA_KEY = ["site_id", "via"]


def traverse_links(nodes: DataFrame, combine_exprs: Mapping[str, str]) -> DataFrame:
    """Follow `next_id` from every node until the walk terminates or a cycle is detected.

    `nodes` has `site_id`, a unique `id`, a nullable `next_id` and any other columns, and is scanned
    several times. When a walk is extended with the walk that starts at its `next_id`,
    `combine_exprs` gives the SQL for each column's new value, with the other walk's columns
    prefixed `ahead_`: `{"hops": "hops + ahead_hops"}`. Other columns are unchanged. Nodes in a
    cycle may be combined more than once.

    Adds `ending`: 'root' if the last node has no link, 'orphan' if it links to a missing node, or
    'cycle'. `low_id` is the minimum id in the cycle if there is one, else the minimum id visited.
    """
    walks = nodes.selectExpr(
        "*", "if(next_id IS NULL, 'root', NULL) AS ending", "id AS low_id"
    )
    ahead_cols = [
        f"{name} AS ahead_{name}"
        for name in ["next_id", "ending", "low_id", *combine_exprs]
    ]
    finished = []
    while True:
        ahead = union_all([*finished, walks]).selectExpr(
            "site_id", "id AS hop_id", "true AS is_open", *ahead_cols
        )
        finished.append(walks.where("ending IS NOT NULL"))
        walks = walks.where("ending IS NULL")
        ahead = _prune_to_frontier(walks, ahead)
        get_hot_keys = cache(partial(_busy_nodes, walks, ahead))
        for _ in range(HOPS_PER_PASS):
            walks = _extend_walks(walks, ahead, combine_exprs, get_hot_keys)
        walks = _materialize_pass(walks)
        if walks.where("ending IS NULL").isEmpty():
            return union_all([*finished, walks]).drop("next_id")


def _prune_to_frontier(walks: DataFrame, ahead: DataFrame) -> DataFrame:
    """Filter `ahead` to the next nodes of active walks, unless it is small enough to broadcast.

    No hop in the pass can reach any other node. Pruning avoids reshuffling every node in each pass
    when only a few long chains remain.
    """
    if fits_broadcast(ahead):
        return ahead
    frontier = walks.selectExpr("site_id", "next_id AS hop_id").distinct()
    return materialize(
        ahead.join(frontier, ["site_id", "hop_id"], "left_semi"), "nodes"
    )


def _busy_nodes(walks: DataFrame, ahead: DataFrame) -> HotKeys:
    """Find the hot keys across all hops of a pass, propagating only a walk count per node."""
    active_links = ahead.where("ahead_ending IS NULL")
    hop_counts = []
    frontier = walks.selectExpr(
        "site_id", "next_id AS hop_id", "true AS is_open", "1L AS n_walks"
    )
    for _ in range(HOPS_PER_PASS):
        hop_counts.append(
            frontier.groupBy(_HOP_KEY).agg(expr("sum(n_walks) AS n_walks"))
        )
        frontier = (
            hop_counts[-1]
            .join(active_links, _HOP_KEY)
            .withColumn("hop_id", col("ahead_next_id"))
        )
    return hot_keys(union_all(hop_counts), _HOP_KEY, "n_walks")


def _extend_walks(
    walks: DataFrame,
    ahead: DataFrame,
    combine_exprs: Mapping[str, str],
    get_hot_keys: Callable[[], HotKeys],
) -> DataFrame:
    """Extend each active walk with the walk that starts at its `next_id`.

    If both have the same minimum id, that node has been visited twice. This detects and identifies
    a cycle without storing the set of visited nodes.
    """
    updates = (
        {
            "next_id": "ahead_next_id",
            "low_id": "if(ahead_ending = 'cycle', ahead_low_id, least(low_id, ahead_low_id))",
            "ending": """CASE WHEN ahead_low_id IS NULL THEN coalesce(ending, 'orphan')
                          WHEN ahead_low_id = low_id THEN 'cycle'
                          ELSE ahead_ending END""",
        }
        | {
            name: f"if(ahead_low_id IS NULL, {name}, {sql})"
            for name, sql in combine_exprs.items()
        }
    )
    # Finished walks match nothing. A null join key would shuffle them all to a single partition.
    keyed = walks.selectExpr(
        "*", "coalesce(next_id, id) AS hop_id", "ending IS NULL AS is_open"
    )
    return join_lookup(keyed, ahead, _HOP_KEY, ["id"], "left", get_hot_keys).selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in walks.columns)
    )


def cycles(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose walk reaches a cycle. `nodes` is as for `traverse_links`.

    Adds `cycle_id`, the minimum id in the cycle, and `cycle_length`, set only on that node's row.
    """
    walks = traverse_links(
        nodes.selectExpr("*", "1L AS n_met", "0L AS low_at"),
        {
            "n_met": "n_met + ahead_n_met",
            "low_at": "if(ahead_low_id <= low_id, n_met + ahead_low_at, low_at)",
        },
    )
    return walks.where("ending = 'cycle'").selectExpr(
        *nodes.drop("next_id").columns,
        "low_id AS cycle_id",
        "if(id = low_id, low_at, NULL) AS cycle_length",
    )


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes that are part of a cycle. `nodes` is as for `traverse_links`.

    Each row has `cycle_id`, `cycle_length` and `place`, the node's 0-based position in the cycle,
    starting from the successor of the node with the minimum id.
    """
    candidates = cycles(nodes.selectExpr("site_id", "id", "next_id", "next_id AS link"))
    starts = candidates.where("id = cycle_id").selectExpr(
        "site_id", "link AS id", "cycle_length"
    )
    # Break each cycle at its minimum id, turning it into the path from its start node to the root.
    acyclic = (
        candidates.drop("cycle_length")
        .join(starts, ["site_id", "id"], "left")
        .selectExpr(
            "site_id",
            "id",
            "if(id = cycle_id, NULL, link) AS next_id",
            "cycle_id",
            "cycle_length",
            "nvl2(cycle_length, 0L, NULL) AS place",
        )
    )
    aggregations = dict.fromkeys(["cycle_id", "cycle_length", "place"], "max")
    return aggregate_subtrees(acyclic, aggregations, distance="place").where(
        "place IS NOT NULL"
    )


def aggregate_subtrees(
    nodes: DataFrame, aggregations: Mapping[str, str], distance: str
) -> DataFrame:
    """Aggregate over each node and all of its descendants. The graph must be acyclic.

    `aggregations` maps each column to an aggregate function, such as 'sum' or 'max'. The `distance`
    column is incremented for every link traversed. In each pass, a node sends its partial aggregate
    to the ancestor `stride` links away, then the stride doubles. Row size is independent of depth.
    """
    node_key, stride = ["site_id", "id"], 1
    while True:
        linked = nodes.where("next_id IS NOT NULL")
        propagated = linked.selectExpr(
            "site_id",
            "next_id AS id",
            *(
                f"{name} + {stride} AS {name}" if name == distance else name
                for name in aggregations
            ),
        )
        next_hops = linked.selectExpr("site_id", "id AS via", "next_id")
        jumps = join_lookup(
            linked.selectExpr(*node_key, "next_id AS via"), next_hops, _VIA_KEY, ["id"]
        )
        node_values = nodes.selectExpr(*node_key, *aggregations, "true AS is_node")
        aggregated = (
            union_all([node_values, propagated, jumps.drop("via")])
            .groupBy(node_key)
            .agg(
                expr("max(is_node) AS is_node"),
                expr("max(next_id) AS next_id"),
                *(
                    expr(f"{agg_func}({name}) AS {name}")
                    for name, agg_func in aggregations.items()
                ),
            )
        )
        nodes, stride = _materialize_pass(aggregated.where("is_node")), 2 * stride
        if nodes.where("next_id IS NOT NULL").isEmpty():
            return nodes.select(*node_key, *aggregations)


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return every distinct (`site_id`, `id`, `next_id`) connected by one or more links.

    Unlike in `traverse_links`, a node may have multiple outgoing links.
    """
    pairs = links.selectExpr("site_id", "id", "next_id", "1L AS steps")
    max_steps = 1
    while True:
        frontier = pairs.where(f"steps = {max_steps}").selectExpr(
            "site_id", "id", "next_id AS via"
        )
        next_hops = pairs.withColumnRenamed("id", "via")
        extended = join_lookup(frontier, next_hops, _VIA_KEY, ["id"]).selectExpr(
            "site_id", "id", "next_id", f"steps + {max_steps} AS steps"
        )
        shortest_paths = (
            pairs.unionByName(extended)
            .groupBy("site_id", "id", "next_id")
            .agg(expr("min(steps) AS steps"))
        )
        max_steps *= 2
        pairs = _materialize_pass(shortest_paths)
        if pairs.where(f"steps = {max_steps}").isEmpty():
            return pairs.drop("steps")


def _materialize_pass(df: DataFrame) -> DataFrame:
    with conf_unless_set(df.sparkSession, SKEW_JOIN_CONF):
        return materialize(df, "walks")
