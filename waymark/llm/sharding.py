"""Sharding by rendezvous hashing.

Each (key, shard) pair gets a hash-based score, and a key is assigned to its lowest-scoring shard.
Scores are deterministic, so adding a shard only moves keys to that shard, and removing one only
moves the keys it held.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    log,
    struct,
    to_json,
    xxhash64,
)

from waymark.llm.rows import uniform_hash
from waymark.operators.numbering import number_rows


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `n_shards` - 1."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return a key's shard. Each shard's expected share of keys is proportional to its weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is
    treated as a regular key. Ties are broken by the smaller shard id.
    """
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")
    key_hash = xxhash64(key.cast("string"))
    # Scores are exponentially distributed with the weight as rate, so a shard's probability of
    # having the minimum is proportional to its weight.
    scores = [
        struct(
            (-log(uniform_hash(key_hash, lit(shard))) / float(weight)).alias("wait"),
            lit(shard).alias("shard"),
        )
        for shard, weight in weights.items()
        if weight
    ]
    return array_min(array(scores))["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, its gapless zero-based position within the shard.

    Slots are ordered by a hash of the key, giving a deterministic pseudorandom order. No task sorts
    an entire shard. Rows with the same key, including null, get the same shard and consecutive
    slots, with ties broken by a hash of the row. Duplicate rows are preserved. Existing `shard` and
    `slot` columns are replaced, and other columns of any type pass through. Empty input yields an
    empty result.
    """
    sharded_df = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(col(key), weights).alias("shard"),
        xxhash64(col(key).cast("string")).alias("order"),
        xxhash64(to_json(struct("*"))).alias("tie"),
    )
    numbered_df = number_rows(
        sharded_df, ["shard"], ["order", "tie"], "number", drop=["order", "tie"]
    )
    return numbered_df.select("row.*", "shard", (col("number") - 1).alias("slot"))


def find_moved_rows(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by resharding, with their `old_shard` and `new_shard`."""
    shards = {
        "old_shard": shard_for_key(col(key), old_weights),
        "new_shard": shard_for_key(col(key), new_weights),
    }
    return df.withColumns(shards).where("old_shard != new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
