"""Build a trie of shared conversation prefixes and count the tokens saved by deduplicating them.

Turns are shuffled as 128-bit digests rather than as text. Spark range-partitions the hashed
conversations, `turn_matrices` computes the nodes of each shard, and only the nodes on a shard's two
boundaries are aggregated across shards. Duplicates of one conversation can span multiple shards.

Very long conversations are also split by depth into sections (see `turn_paths`). Later sections
form small independent tries, whose totals are propagated up to their ancestor nodes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from waymark.llm.turn_matrices import (
    PARTIAL_NODE_SCHEMA,
    SUBTREE_TOTAL_COLUMNS,
    node_parts,
)
from waymark.llm.turn_paths import SECTION_KEY, build_section_paths
from waymark.operators.joins import union_all
from waymark.session import conf_unless_set
from waymark.storage.scratch import materialize

NODE_KEY = ["conv_id", "depth"]
TURNS_PER_SHARD = 500_000
TURNS_PER_SECTION = 1_024
# Spark samples whole paths to choose range bounds, so reduce the sample size when paths are long.
_SAMPLED_TURNS = 2_000_000
_SAMPLED_PATHS_PER_SHARD = 100
_ADDITIVE_COLUMNS = ["n_convs", "n_children", "n_forks", "saved_tokens"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, whose members are the conversations sharing it.

    `nodes` is keyed by `conv_id` (the smallest member) and `depth` (the number of turns). It also
    has `parent_conv_id` (null for the root), `n_convs`, `n_children` and `n_words` (in the last
    turn). `n_leaves` and `saved_tokens` (the words in all duplicate turns) cover the node's
    subtree, including the node itself.

    `endings` uses the same key columns, with an `ended` array of the members that end at the node.
    A large group is split into several sorted arrays with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
    turns_per_section: int = TURNS_PER_SECTION,
) -> PrefixTrie:
    """Build the prefix trie of `turns`, which has an integer `conv_id`, `turn`, `role` and `text`.

    A null role or text is treated as empty, and texts are compared in full. A null `turn` sorts
    first, ties are broken by role and then text, and a duplicate row counts as another turn. Rows
    with a null `conv_id` and extra columns are ignored. `conversations` may list additional ids;
    those without turns end at the root. If there are no conversations, there is no root.
    `turns_per_shard` and `turns_per_section` limit task and record size without affecting the result.
    """
    paths = materialize(
        build_section_paths(turns, conversations, turns_per_section), "paths"
    )
    zero_total_paths = paths.withColumns(
        dict.fromkeys(SUBTREE_TOTAL_COLUMNS, expr("0L"))
    )
    if paths.where("section > 0").isEmpty():
        trie = _build_trie_from_paths(zero_total_paths, turns_per_shard)
    else:
        section_roots = _build_trie_from_paths(
            zero_total_paths.where("section > 0"), turns_per_shard
        ).nodes.where("depth = 1")
        paths = materialize(_with_subtree_totals(paths, section_roots), "paths")
        first = _build_trie_from_paths(paths.where("section = 0"), turns_per_shard)
        later = _build_trie_from_paths(paths.where("section > 0"), turns_per_shard)
        trie = _stack(first, later, turns_per_section)
    return PrefixTrie(trie.nodes.drop("section"), trie.endings.drop("section"))


def _build_trie_from_paths(paths: DataFrame, turns_per_shard: int) -> PrefixTrie:
    """Build a trie from `paths` without merging sections, keeping each node's `section`."""
    shards = _range_shards(paths, turns_per_shard).groupBy("shard")
    partial_nodes = materialize(
        shards.applyInArrow(node_parts, PARTIAL_NODE_SCHEMA), "nodes"
    )

    interior_nodes = partial_nodes.where("seam IS NULL")
    boundary_nodes = partial_nodes.where("seam IS NOT NULL")
    merged_nodes = boundary_nodes.groupBy(
        "seam", "parent_seam", "depth", "n_words"
    ).agg(
        *(F.min(name).alias(name) for name in ("shard", *SECTION_KEY)),
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
    )
    merged_nodes = materialize(merged_nodes, "seams")
    # Replicate the boundary node ids per shard so the root's children don't all join in one task.
    boundary_ids = boundary_nodes.select("shard", "seam").join(
        merged_nodes.select("seam", "conv_id"), "seam"
    )
    parent_ids = boundary_ids.selectExpr(
        "shard", "seam AS parent_seam", "conv_id AS parent_conv_id"
    )

    all_nodes = union_all([interior_nodes, merged_nodes]).drop("ended")
    boundary_children = all_nodes.drop("parent_conv_id").join(
        parent_ids, ["shard", "parent_seam"]
    )
    nodes = boundary_children.unionByName(
        all_nodes.where("parent_seam IS NULL")
    ).selectExpr(
        *NODE_KEY,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_forks + 1 AS n_leaves",
        "saved_tokens",
        "n_words",
        "section",
    )
    endings = interior_nodes.unionByName(
        boundary_nodes.drop("conv_id").join(boundary_ids, ["shard", "seam"])
    )
    endings = endings.where("size(ended) > 0").select(*NODE_KEY, "ended", "section")
    return PrefixTrie(nodes, endings)


def _with_subtree_totals(paths: DataFrame, section_roots: DataFrame) -> DataFrame:
    """Add the `SUBTREE_TOTAL_COLUMNS`, summed over each conversation's deeper sections.

    Only a section root's smallest member carries its totals, which avoids double counting. The
    window buffers just two numbers per section.
    """
    deeper_sections_window = """OVER (PARTITION BY conv_id ORDER BY section DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    section_stats = paths.select(SECTION_KEY).join(section_roots, SECTION_KEY, "left")
    totals = section_stats.selectExpr(
        *SECTION_KEY,
        f"coalesce(sum(saved_tokens) {deeper_sections_window}, 0) AS saved_below",
        f"coalesce(sum(n_leaves - 1) {deeper_sections_window}, 0) AS forks_below",
    )
    return paths.join(totals, SECTION_KEY)


def _stack(first: PrefixTrie, later: PrefixTrie, turns_per_section: int) -> PrefixTrie:
    """Merge the `later` sections into the `first` section's trie at their absolute depths.

    A node on a section boundary appears twice. The upper section provides its parent and word
    count, and the lower section provides its children and the members that actually end at it.
    """

    def with_absolute_depth(df: DataFrame) -> DataFrame:
        absolute_depth = expr(f"section * {turns_per_section} + depth - 1")
        return df.where("depth > 0").withColumn("depth", absolute_depth)

    later_nodes = later.nodes.withColumn(
        "parent_conv_id", expr("if(depth > 1, parent_conv_id, NULL)")
    )
    nodes = first.nodes.unionByName(with_absolute_depth(later_nodes))
    is_boundary = col("depth") % turns_per_section == 0
    agg_exprs = (F.max(name).alias(name) for name in nodes.drop(*NODE_KEY).columns)
    merged_nodes = nodes.where(is_boundary).groupBy(NODE_KEY).agg(*agg_exprs)
    endings = first.endings.unionByName(with_absolute_depth(later.endings))
    return PrefixTrie(
        nodes.where(~is_boundary).unionByName(merged_nodes),
        endings.where(f"depth < (section + 1) * {turns_per_section}"),
    )


def _range_shards(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    """Range-partition paths into shards, copying each shard's last path to the next as `borrowed`."""
    spark = paths.sparkSession
    n_paths, n_turns = paths.selectExpr(
        "count(*)", "coalesce(sum(size(n_words) + 1), 1)"
    ).first()
    n_shards = max(spark.sparkContext.defaultParallelism, n_turns // turns_per_shard)
    sample_size = min(
        _SAMPLED_PATHS_PER_SHARD, 1 + _SAMPLED_TURNS * n_paths // (n_turns * n_shards)
    )
    sampling_conf = {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": str(sample_size)
    }
    partitioned = paths.repartitionByRange(n_shards, "path", "conv_id")
    with conf_unless_set(spark, sampling_conf):
        # Materialize, because a recomputed task could otherwise see different range bounds.
        sharded = materialize(
            partitioned.withColumn("shard", spark_partition_id()), "shards"
        )
    # Each range includes its boundary row, so there is never an empty shard between two others.
    last_path = F.max(struct("path", *SECTION_KEY, "n_words", *SUBTREE_TOTAL_COLUMNS))
    last_path_by_shard = sharded.groupBy("shard").agg(last_path.alias("last"))
    overlap_rows = last_path_by_shard.selectExpr(
        "last.*", "shard + 1 AS shard", "true AS borrowed"
    )
    with_overlap = sharded.withColumn("borrowed", lit(False)).unionByName(overlap_rows)
    # Digests are small relative to their compute cost, so don't let Spark size tasks by data volume.
    return with_overlap.repartition(n_shards, "shard")
