"""Build the trie nodes for one shard of conversations from padded matrices of turn IDs.

Sorting the rows lexicographically makes each node's conversations contiguous. A cell starts a new
node if it, or any cell to its left, differs from the previous row, so `reduceat` over those starts
aggregates all nodes at all depths at once. The matrix is split into column bands, each holding only
the rows that reach that depth, so one long conversation does not force padding on all the others.

Each shard also receives the previous shard's last conversation as an overlap row (`borrowed`), which
is not counted in any node. Every cell is therefore compared with its predecessor in the global sort
order, which makes the metrics additive across shards.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TURN_DIGEST_BYTES = 16
MAX_CELLS_PER_BAND = 1 << 20
MAX_BAND_WIDTH = 256

PARTIAL_NODE_SCHEMA = """shard int, depth long, conv_id long, parent_conv_id long, n_words long,
    n_convs long, n_children long, n_forks long, saved_tokens long, ended array<long>,
    seam binary, parent_seam binary, section long"""
# Totals for the subtree below a path's last node, from sections that are computed separately.
SUBTREE_TOTAL_COLUMNS = ("saved_below", "forks_below")

# Flags marking which of the shard's two boundary rows a node contains, if any.
_INSIDE, _BORROWED, _LAST = range(3)


@dataclass(frozen=True)
class DepthBand:
    """Sorted rows for a depth range starting at `top`. The last column is the next band's first."""

    top: int
    rows: np.ndarray
    present: np.ndarray
    starts: np.ndarray
    n_words: np.ndarray


def node_parts(shard: pa.Table) -> pa.Table:
    """Compute partial trie nodes (`PARTIAL_NODE_SCHEMA`) from a shard's paths.

    Input rows have `conv_id`, `section`, `path`, `n_words`, `borrowed` and `SUBTREE_TOTAL_COLUMNS`.
    `n_forks` counts the children after each node's first, summed over the subtree, and `ended` lists
    the conversations whose path ends at the node. A node that may span shards has a `seam`, a digest
    of its turn prefix that is identical in every shard.
    """
    shard = shard.sort_by([("borrowed", "descending"), ("conv_id", "ascending")])
    conv_ids = shard["conv_id"].to_numpy()
    is_owned = ~shard["borrowed"].to_numpy()
    paths = shard["path"].to_pylist()
    last_row = paths.index(max(paths))
    boundary_flags = np.where(is_owned, _INSIDE, _BORROWED)
    boundary_flags[last_row] = _LAST

    bands = list(
        _iter_sorted_bands(paths, pc.list_flatten(shard["n_words"]).to_numpy())
    )
    nodes = _aggregate_nodes(bands, shard, is_owned, boundary_flags)
    parents, last_nodes = _link_nodes(bands)

    prefixes = [_prefix_digests(paths[row]) for row in (0, last_row)]
    digests = pa.array([None, *prefixes[0], *prefixes[1]], pa.binary())
    node_flags = nodes.pop("edge")
    depth = nodes["depth"]
    merge_keys = digests.take(
        np.choose(node_flags, [0, 1 + depth, 1 + len(prefixes[0]) + depth])
    )
    parent_indices = pa.array(parents, mask=depth == 0)
    n_ended = np.bincount(last_nodes[is_owned], minlength=len(depth))
    ended_ids = conv_ids[is_owned][np.argsort(last_nodes[is_owned], kind="stable")]
    columns = nodes | {
        "shard": pa.repeat(shard["shard"][0], len(depth)),
        "parent_conv_id": pa.array(nodes["conv_id"]).take(parent_indices),
        "ended": pa.ListArray.from_arrays(np.append(0, np.cumsum(n_ended)), ended_ids),
        "seam": merge_keys,
        "parent_seam": merge_keys.take(parent_indices),
    }
    return pa.table(columns).filter(nodes["n_convs"] > 0)


def _iter_sorted_bands(paths: list[bytes], n_words: np.ndarray) -> Iterator[DepthBand]:
    """Yield bands in order of increasing depth. Rows are sorted with a stable sort."""
    lengths = np.fromiter(map(len, paths), np.int64) // TURN_DIGEST_BYTES
    offsets = np.cumsum(lengths) - lengths
    # Assign IDs in byte order to match how Spark sorted the shards. ID 0 is reserved for padding.
    digests = np.frombuffer(b"".join(paths), f"S{TURN_DIGEST_BYTES}")
    turn_ids = np.append(0, np.unique(digests, return_inverse=True)[1] + 1)
    n_words = np.append(0, n_words)

    rows = np.arange(len(paths))
    prefix_ids = 0
    top = 0
    while rows.size:
        width = min(
            MAX_CELLS_PER_BAND // rows.size + 1,
            MAX_BAND_WIDTH,
            lengths[rows].max() - top + 1,
        )
        depths = np.arange(top, top + width + 1)
        present = depths <= lengths[rows, None]
        turn_indices = np.where(present & (depths > 0), offsets[rows, None] + depths, 0)
        matrix = turn_ids[turn_indices]
        matrix[:, 0] = prefix_ids
        order = np.lexsort(matrix.T[::-1])
        changed = np.diff(matrix[order], axis=0, prepend=-1) != 0
        starts = np.logical_or.accumulate(changed, axis=1)
        band = DepthBand(
            top, rows[order], present[order], starts, n_words[turn_indices[order]]
        )
        yield band
        has_more = band.present[:, -1]
        rows = band.rows[has_more]
        prefix_ids = np.cumsum(starts[:, -1])[has_more]
        top = top + width


def _aggregate_nodes(
    bands: list[DepthBand],
    shard: pa.Table,
    is_owned: np.ndarray,
    boundary_flags: np.ndarray,
) -> dict[str, np.ndarray]:
    """Aggregate metrics for each run of equal cells, ordered by depth. Padding has `n_convs` 0."""
    conv_ids = shard["conv_id"].to_numpy()
    sections = shard["section"].to_numpy()
    saved_below, forks_below = (
        shard[name].to_numpy() * is_owned for name in SUBTREE_TOTAL_COLUMNS
    )
    results = []
    for band in reversed(bands):
        starts, next_starts = band.starts[:, :-1], band.starts[:, 1:]
        is_member = band.present & is_owned[band.rows, None]
        starts_child = next_starts & is_member[:, 1:]
        is_fork = starts_child & ~starts & np.roll(band.present[:, 1:], 1, axis=0)
        saved_tokens = band.n_words[:, :-1] * ~starts
        owned_ids = np.where(is_owned, conv_ids, np.iinfo(np.int64).max)[
            band.rows, None
        ]
        aggregations = {
            "conv_id": (np.minimum, owned_ids),
            "section": (np.minimum, sections[band.rows, None]),
            "edge": (
                np.maximum,
                boundary_flags[band.rows, None] * band.present[:, :-1],
            ),
            "n_words": (np.maximum, band.n_words[:, :-1]),
            "n_convs": (np.add, is_member[:, :-1]),
            "n_children": (np.add, starts_child),
            "n_forks": (np.add, _reverse_cumsum(is_fork, forks_below, band.rows)),
            "saved_tokens": (
                np.add,
                _reverse_cumsum(saved_tokens, saved_below, band.rows),
            ),
        }
        offsets = np.flatnonzero(starts.T)
        metrics = {
            name: ufunc.reduceat(
                np.broadcast_to(values, starts.shape).T.ravel(), offsets, dtype=int
            )
            for name, (ufunc, values) in aggregations.items()
        }
        results.append(metrics | {"depth": band.top + offsets // len(band.rows)})
    return {
        name: np.concatenate([result[name] for result in reversed(results)])
        for name in results[0]
    }


def _reverse_cumsum(
    values: np.ndarray, carry: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's suffix sums, updating `carry` in place to pass totals between bands."""
    sums = np.cumsum(values[:, ::-1], axis=1)[:, ::-1] + carry[rows, None]
    carry[rows] = sums[:, 0]
    return sums


def _link_nodes(bands: list[DepthBand]) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent and each row's last node, as indices into `_aggregate_nodes` output."""
    last_nodes = np.zeros(len(bands[0].rows), np.int64)
    parents, n_nodes = [], 0
    for band in bands:
        starts = band.starts[:, :-1].T
        node_indices = n_nodes + np.cumsum(starts).reshape(starts.shape) - 1
        parents.append(np.vstack([last_nodes[band.rows], node_indices[:-1]])[starts])
        last_nodes[band.rows] = np.where(band.present[:, :-1].T, node_indices, 0).max(
            axis=0
        )
        n_nodes = node_indices[-1, -1] + 1
    return np.concatenate(parents), last_nodes


def _prefix_digests(path: bytes) -> list[bytes]:
    def extend_digest(digest: bytes, turn: tuple[int, ...]) -> bytes:
        return hashlib.sha256(digest + bytes(turn)).digest()

    return list(
        accumulate(batched(path, TURN_DIGEST_BYTES), extend_digest, initial=b"")
    )
