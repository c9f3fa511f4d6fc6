"""PageRank over the bipartite graph of posts and their categories and tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymark.operators.joins import join_lookup
from waymark.operators.listings import TERM_KEY
from waymark.operators.visibility import ITEM_KEY
from waymark.storage.scratch import materialize

DAMPING_FACTOR = 0.85
BASE_SCORE = 0.15

# Nodes with more edges than this are salted to spread their join across multiple tasks.
LINKS_PER_SLICE = 200_000
ITERATIONS_PER_CHECKPOINT = 10

_NODE_KEYS_BY_SIDE = {"post": ITEM_KEY, "listing": TERM_KEY}


def compute_post_scores(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute `n_links` and the PageRank `score` of each linked post from `term_posts` rows.

    All scores start at 1. The graph is bipartite, so a post's next score depends only on listings
    and vice versa. The final post scores therefore need only one side per iteration, and the other
    side is never computed.
    """
    if iterations < 1:
        raise ValueError("scores need at least one iteration")
    edges = materialize(edges.select(*TERM_KEY, "post_id"), "links")
    src_side, dst_side = (
        ("post", "listing") if iterations % 2 == 0 else ("listing", "post")
    )
    degree = expr("count(*) AS n_links")
    scores = edges.groupBy(_NODE_KEYS_BY_SIDE[src_side]).agg(
        degree, expr("1D AS score")
    )
    for side in _NODE_KEYS_BY_SIDE:
        edges = _with_salt(edges, side)

    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        scores = (
            _compute_contributions(edges, scores, src_side)
            .groupBy(_NODE_KEYS_BY_SIDE[dst_side])
            .agg(
                degree, expr(f"{BASE_SCORE}D + {DAMPING_FACTOR}D * sum(share) AS score")
            )
        )
        src_side, dst_side = dst_side, src_side
    return scores


def _with_salt(edges: DataFrame, side: str) -> DataFrame:
    """Add a salt column if `side` has high-degree nodes. The salt count scales with the degree."""
    key = _NODE_KEYS_BY_SIDE[side]
    counts = edges.groupBy(key).agg(
        expr(f"(count(*) - 1) DIV {LINKS_PER_SLICE} + 1 AS n_slices")
    )
    hot_nodes = materialize(counts.where("n_slices > 1"), "large-nodes")
    if hot_nodes.isEmpty():
        return edges
    cols = ["post_id", "term_id"]
    return join_lookup(edges, hot_nodes, key, cols, "left").selectExpr(
        *edges.columns,
        f"pmod(xxhash64({', '.join(cols)}), coalesce(n_slices, 1)) AS {side}_slice",
    )


def _compute_contributions(edges: DataFrame, scores: DataFrame, side: str) -> DataFrame:
    """Add `share` to each edge: the score of its node on `side` divided by that node's degree."""
    join_keys = _NODE_KEYS_BY_SIDE[side]
    if f"{side}_slice" in edges.columns:
        join_keys = [*join_keys, f"{side}_slice"]
        salts = expr(f"explode(sequence(0, (n_links - 1) DIV {LINKS_PER_SLICE}))")
        scores = scores.withColumn(join_keys[-1], salts)
    return edges.join(
        scores.selectExpr(*join_keys, "score / n_links AS share"), join_keys
    )
