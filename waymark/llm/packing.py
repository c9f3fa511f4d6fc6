"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

Spark computes a histogram of piece lengths, which has at most one entry per token of sequence
capacity. Bin completion plans the sequences from that histogram, and each piece is then assigned a
position in the plan by its rank among pieces of the same length. The whole corpus is thus packed as
a single problem, and the result does not depend on partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from waymark.llm.bin_completion import MAX_STEPS, BinPattern, plan_bins
from waymark.llm.rows import create_literal_df
from waymark.llm.tokens import ID_BYTES
from waymark.operators.numbering import number_rows

SEQUENCE_TOKENS = 1024

_PLACEMENT_SCHEMA = (
    "length long, first long, last long, sequence long, offset long, each long"
)


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split the output of `tokenize` into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    A document of up to `capacity` tokens becomes a single piece. Longer documents are split into
    pieces of `capacity` tokens, except that the first piece may be shorter.
    """
    n_tokens = (F.length("ids") / ID_BYTES).cast("int")
    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def build_piece(end):
        start = greatest(end - capacity, lit(0))
        return struct(
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "ids"
            ),
        )

    pieces = posexplode(transform(end_offsets, build_piece)).alias("piece", "part")
    return tokenized.select("doc_id", pieces).select("doc_id", "piece", "part.*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_steps: int | None = MAX_STEPS,
) -> DataFrame:
    """Assign each row of `pieces` (doc_id, piece, length) a `sequence_id` and contiguous `offset`.

    `max_steps` only limits the search for fewer sequences (None for no limit); every piece is
    always placed. Each row also gets the overall `optimality_gap`, an upper bound on how many
    sequences further search could save. A gap of 0 proves the packing optimal.

    Pieces of equal length are ordered by a hash of `doc_id` and `piece`. Null ids and duplicate
    rows are packed like any other row. Other columns pass through unless they share a name with an
    added column. Empty input produces no rows. A length outside 1 to `capacity` raises an error.
    """
    keyed = pieces.drop("sequence_id", "offset", "optimality_gap").select(
        struct("*").alias("row"),
        coalesce("length", lit(0)).alias("length"),
        xxhash64("doc_id", "piece").alias("order"),
    )
    ranked = number_rows(keyed, ["length"], ["order"], "rank", drop=["order"])
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    length_counts = dict(ranked.groupBy(clamped_length).count().collect())
    plan = plan_bins(length_counts, capacity, max_steps)
    placements = create_literal_df(
        pieces.sparkSession, _iter_placements(plan.bins), _PLACEMENT_SCHEMA
    )
    return (
        ranked.join(broadcast(placements), "length")
        .where("rank BETWEEN first AND last")
        .selectExpr(
            "row.*",
            "sequence + (rank - first) DIV each AS sequence_id",
            "offset + (rank - first) % each * length AS offset",
            f"{plan.gap}L AS optimality_gap",
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token `ids` and the `doc_ids` and `lengths` of its pieces."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _iter_placements(pattern_counts: Mapping[BinPattern, int]) -> Iterator[dict]:
    """Yield the range of piece ranks assigned to each length in each bin pattern.

    `each` is the number of pieces of that length per sequence. The number of patterns is bounded by
    the search steps or a small multiple of the capacity, regardless of corpus size.
    """
    placed_counts, sequence_id = Counter(), 0
    for pattern, n_sequences in pattern_counts.items():
        offset = 0
        for length, pieces_per_sequence in pattern:
            first_rank = placed_counts[length] + 1
            placed_counts[length] += pieces_per_sequence * n_sequences
            yield {
                "length": length,
                "first": first_rank,
                "last": placed_counts[length],
                "sequence": sequence_id,
                "offset": offset,
                "each": pieces_per_sequence,
            }
            offset += length * pieces_per_sequence
        sequence_id += n_sequences
