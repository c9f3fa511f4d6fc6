"""Connected components of a graph whose nodes are 64-bit integers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, pmod, xxhash64

from waymark.operators.joins import join_lookup
from waymark.storage.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce `edges` (node, parent) until each node's only parent is its component's smallest node.

    That root node has no row of its own. Each iteration locally contracts partitions of about
    `edges_per_task` edges and then applies pointer jumping (replacing each parent with its parent),
    so even long chains converge in few iterations. Edges are partitioned by their larger endpoint,
    so the edges to a huge component's root are not skewed into one task. The partition count is
    never below the session's default parallelism.
    """
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(edges, "links")
    while True:
        n_partitions = max(min_partitions, math.ceil(edges.count() / edges_per_task))
        partitions = edges.groupBy(
            pmod(xxhash64(greatest("node", "parent")), n_partitions)
        )
        star_edges = materialize(
            partitions.applyInArrow(_contract_partition, EDGE_SCHEMA).distinct(),
            "links",
        )
        parent_lookup = star_edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent"), count("*").alias("n_parents")
        )
        parent_lookup = materialize(parent_lookup, "parents")
        shortcut_edges = join_lookup(
            star_edges, parent_lookup, ["parent"], ["node"], "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        edges = materialize(shortcut_edges, "links")
        if (
            edges.where("moved").isEmpty()
            and parent_lookup.where("n_parents > 1").isEmpty()
        ):
            return star_edges


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal equivalent edge set, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_partition(share: pa.Table) -> pa.Table:
    return pa.table(
        build_star_edges(share["node"].to_numpy(), share["parent"].to_numpy())
    )
