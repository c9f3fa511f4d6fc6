"""Link 64-bit fingerprints by Hamming distance using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold >= -1, with the thresholds summing to
d - m + 1. Two fingerprints within distance d are then within the threshold in at least one
partition (Qin et al., 2018). Any such allocation finds every match, so each fingerprint uses its
cheapest one: it skips a partition where it has many candidates and probes a wider radius in another.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode, expr, lit

from waymark.llm.batches import concat_ranges, slice_by_size
from waymark.llm.components import EDGE_SCHEMA, build_star_edges
from waymark.operators.joins import join_lookup
from waymark.storage.scratch import materialize

FINGERPRINT_BITS = 64
SEGMENT_BITS = 16
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 100
TILE_SIZE = 512
ROWS_PER_BATCH = 1 << 20

_ENTRY_SCHEMA = (
    "partition int, value long, fingerprint long, indexed boolean, probing boolean"
)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (node, parent) edges that transitively connect fingerprints within `max_distance`.

    `fingerprints` must be unique on `fingerprint` and is scanned several times. Matching pairs are
    reduced to spanning edges in the task that finds them, so a dense cluster never emits all pairs.
    `n_partitions` affects only performance, and by default is chosen from the fingerprint count.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    n_partitions = n_partitions or choose_partition_count(count, max_distance)
    bit_groups = group_bits(
        _compute_bit_correlations(fingerprints, count), n_partitions
    )
    partitions = _compute_partition_stats(fingerprints, bit_groups, count, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _entries(batch["fingerprint"].to_numpy(), partitions, count)

    entries = materialize(
        fingerprints.mapInArrow(generate_entries, _ENTRY_SCHEMA), "probes"
    )
    return _build_tiles(entries, tile_size).mapInArrow(
        lambda tiles: _verify_candidates(tiles, max_distance), EDGE_SCHEMA
    )


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bits, split into `segments` short enough for a lookup table of all values.

    `shares[s][k, v]` is the fraction of all fingerprints at Hamming distance k from v in segment s.
    """

    segments: list[list[int]]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """All of the partition's bit positions."""
        return [bit for segment in self.segments for bit in segment]

    def costs(self, fingerprints: np.ndarray, count: int) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by threshold (from 0) and fingerprint."""
        tables = zip(self.segments, self.shares)
        joint_pmf, *other_pmfs = (
            shares[:, _extract_bits(fingerprints, bits)] for bits, shares in tables
        )
        distances = range(len(joint_pmf))
        for pmf in other_pmfs:
            joint_pmf = np.stack(
                [(joint_pmf[: k + 1] * pmf[k::-1]).sum(axis=0) for k in distances]
            )
        n_probes = np.array([[float(math.comb(len(self.bits), k))] for k in distances])
        return np.cumsum(joint_pmf * count + n_probes * PROBE_COST, axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    `costs[p, t, f]` is the cost of threshold t (0 to the max distance) for fingerprint f in
    partition p. A budget of max distance + 1 units must be fully allocated. Threshold t uses t + 1
    units, and threshold -1 costs nothing.
    """
    n_partitions, n_units, n_fingerprints = costs.shape
    costs_by_units = np.pad(costs, ((0, 0), (1, 0), (0, 0)))
    min_costs, backpointers = costs_by_units[0], []
    for partition_costs in costs_by_units[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_units + 1)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.full((n_partitions, n_fingerprints), n_units)
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = backpointers[partition - 1][
            units[0], np.arange(n_fingerprints)
        ]
        units[0] -= units[partition]
    return units - 1


def choose_partition_count(count: int, max_distance: int) -> int:
    """Return the cheapest partition count for `count` random fingerprints; more need fewer."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        units = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(math.comb(width, k) for n_units in units for k in range(n_units))
        return n_probes * (PROBE_COST + count / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily cluster the most strongly correlated bits into groups of nearly equal size.

    This concentrates the skew in a few partitions, which a fingerprint can then skip.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(group, unassigned)].sum(axis=0).argmax())
            )
        groups.append(group)
    return groups


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
                "n": cooccurrences.ravel(),
            }
        )

    cell_counts = (
        fingerprints.mapInArrow(count_cooccurrences, "cell long, n double")
        .groupBy("cell")
        .sum("n")
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for cell, n in cell_counts.collect():
        joint_probs.flat[cell] = n / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std = np.sqrt(covariance.diagonal()) + 1e-9
    return covariance / np.outer(std, std)


def _compute_partition_stats(
    fingerprints: DataFrame,
    bit_groups: Sequence[list[int]],
    count: int,
    max_distance: int,
) -> list[BitPartition]:
    """Build distance tables from each segment's value counts (at most 65,536 values per segment)."""
    partition_segments = [
        [
            segment.tolist()
            for segment in np.array_split(group, math.ceil(len(group) / SEGMENT_BITS))
        ]
        for group in bit_groups
    ]
    masks = [
        lit(_bitmask(bits)).cast("long")
        for segments in partition_segments
        for bits in segments
    ]
    value_counts = (
        fingerprints.select("fingerprint", explode(array(masks)).alias("mask"))
        .groupBy("mask", expr("fingerprint & mask AS value"))
        .count()
        .toArrow()
    )

    def build_distance_table(bits: list[int]) -> np.ndarray:
        segment_counts = value_counts.filter(pc.field("mask") == _bitmask(bits))
        table = np.zeros((max_distance + 1, 1 << len(bits)), np.float32)
        table[0, _extract_bits(segment_counts["value"].to_numpy(), bits)] = (
            segment_counts["count"].to_numpy() / max(count, 1)
        )
        for bit in range(len(bits)):
            table[1:] += table[:-1, np.arange(table.shape[1]) ^ 1 << bit]
        return table

    return [
        BitPartition(segments, list(map(build_distance_table, segments)))
        for segments in partition_segments
    ]


def _entries(
    fingerprints: np.ndarray, partitions: Sequence[BitPartition], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry in every partition and its probes up to the threshold."""
    costs = np.stack([partition.costs(fingerprints, count) for partition in partitions])
    for partition_id, (partition, thresholds) in enumerate(
        zip(partitions, allocate_thresholds(costs))
    ):
        for distance in range(thresholds.max(initial=0) + 1):
            flip_masks = np.array(
                list(map(_bitmask, combinations(partition.bits, distance))), np.int64
            )
            selected = np.flatnonzero((thresholds >= distance) | (distance == 0))
            for batch_slice in slice_by_size(
                np.full(len(selected), len(flip_masks)), ROWS_PER_BATCH
            ):
                rows = np.repeat(selected[batch_slice], len(flip_masks))
                values = (
                    fingerprints[selected[batch_slice], None] & _bitmask(partition.bits)
                    ^ flip_masks
                )
                yield pa.record_batch(
                    {
                        "partition": np.full(len(rows), partition_id, np.int32),
                        "value": values.ravel(),
                        "fingerprint": fingerprints[rows],
                        "indexed": np.full(len(rows), distance == 0),
                        "probing": thresholds[rows] >= distance,
                    }
                )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Group each bucket into tiles of up to roughly `tile_size` `probes` and `indexed` fingerprints.

    An oversized bucket is split into a grid of tiles. Each probe is replicated across one row and
    each indexed fingerprint across one column.
    """
    bucket_key = ["partition", "value"]
    grid_sizes = entries.groupBy(bucket_key).agg(
        expr(f"count_if(probing) DIV {tile_size} + 1 AS n_rows"),
        expr(f"count_if(indexed) DIV {tile_size} + 1 AS n_columns"),
    )
    skewed_buckets = materialize(
        grid_sizes.where("n_rows * n_columns > 1"), "crowded-buckets"
    )
    return (
        join_lookup(entries, skewed_buckets, bucket_key, ["fingerprint"], "left")
        .fillna({"n_rows": 1, "n_columns": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_rows) AS own_row",
            "pmod(xxhash64(fingerprint), n_columns) AS own_column",
        )
        .selectExpr(
            "*",
            """explode(array_union(
                IF(probing, sequence(own_row * n_columns, (own_row + 1) * n_columns - 1), array()),
                IF(indexed, sequence(own_column, n_rows * n_columns - 1, n_columns), array())
            )) AS tile""",
        )
        .selectExpr(
            *bucket_key,
            "tile",
            "IF(probing AND tile DIV n_columns = own_row, fingerprint, NULL) AS probe",
            "IF(indexed AND tile % n_columns = own_column, fingerprint, NULL) AS target",
        )
        .repartition(*bucket_key, "tile")
        .groupBy(*bucket_key, "tile")
        .agg(
            collect_list("probe").alias("probes"),
            collect_list("target").alias("indexed"),
        )
        .where("array_max(probes) > array_min(indexed)")
        .select("probes", "indexed")
    )


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for the candidate pairs in each tile that are within `max_distance`.

    A pair is found from both sides, so it is only emitted when the probe is the larger fingerprint.
    """
    for batch in tiles:
        probes, indexed = (
            batch[column].flatten().to_numpy() for column in ("probes", "indexed")
        )
        tile_indices = pc.list_parent_indices(batch["probes"]).to_numpy()
        sizes = pc.list_value_length(batch["indexed"]).to_numpy()
        starts = (np.cumsum(sizes) - sizes)[tile_indices]
        n_candidates = sizes[tile_indices]
        for batch_slice in slice_by_size(n_candidates, ROWS_PER_BATCH):
            left = np.repeat(probes[batch_slice], n_candidates[batch_slice])
            right = indexed[
                concat_ranges(starts[batch_slice], n_candidates[batch_slice])
            ]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distance <= max_distance) & (left > right)
            yield build_star_edges(left[is_match], right[is_match])


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into the low bits of an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
