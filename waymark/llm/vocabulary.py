"""Compute exact token counts for a corpus and rank the tokens by frequency.

Tokens are whitespace-delimited words, hashed to 64 bits. The rank table grows with the corpus. Tasks
look up the most frequent tokens in memory, so those tokens never skew a join; all other tokens are
joined to the table. No stage runs two Python operators, as each would need memory for its own worker.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from waymark.llm.batches import (
    map_texts,
    split_words,
    get_text_buffers,
    split_text_batches,
)
from waymark.llm.rows import document_key, join_with_salting, sanitize_text
from waymark.operators.joins import hot_keys, join_lookup
from waymark.operators.numbering import number_rows
from waymark.storage.scratch import materialize

TOKEN_DTYPE = np.dtype("<i8")
# Number of tokens held in task memory. Trades memory against join size without affecting ranks.
HEAD_SIZE = 1 << 20

_HEAD_RANK_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class VocabularyHead:
    """The most frequent `tokens`, sorted by hash in ascending order, and their `ranks`."""

    tokens: np.ndarray
    ranks: np.ndarray

    def split(self, texts: pa.Array) -> list[Sequence]:
        """Return each text's packed ranks (-1 for tokens not in the head) and its unmatched tokens."""
        unique_tokens, inverse, offsets = _tokenize_texts(texts)
        # Search in ascending order so that consecutive binary searches benefit from cache locality.
        order = np.argsort(unique_tokens)
        positions = np.empty(len(unique_tokens), np.int64)
        positions[order] = np.searchsorted(self.tokens, unique_tokens[order])
        in_head = positions < len(self.tokens)
        in_head[in_head] = self.tokens[positions[in_head]] == unique_tokens[in_head]
        ranks = np.full(len(unique_tokens), -1, _HEAD_RANK_DTYPE)
        ranks[in_head] = self.ranks[positions[in_head]]
        rare_idx = np.flatnonzero(~in_head[inverse])
        return [
            pack_slices(ranks[inverse], offsets),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), unique_tokens[inverse[rare_idx]]
            ),
        ]


@dataclass(frozen=True)
class Vocabulary:
    """All tokens, ranked from 0 by descending count, in a `head` and a `tail` table (token, rank).

    `n_tokens[i]` distinct tokens occur `counts[i]` times each. `counts` is in descending order and
    has fewer than sqrt(2n) entries for a corpus of n tokens.
    """

    head: VocabularyHead
    tail: DataFrame
    counts: np.ndarray
    n_tokens: np.ndarray


def pack_slices(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each slice of `values` between consecutive `offsets` to bytes."""
    return [values[start:end].tobytes() for start, end in pairwise(offsets)]


def build_vocabulary(docs: DataFrame, head_size: int = HEAD_SIZE) -> Vocabulary:
    """Count and rank the tokens in `text`, without truncation. Ties go to the smaller token hash."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            unique_tokens, inverse, _ = _tokenize_texts(batch["text"])
            yield pa.record_batch({"token": unique_tokens, "n": np.bincount(inverse)})

    token_counts = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", "0 AS corpus", "-n AS rarity")
    )
    ranked_df = number_rows(
        token_counts, ["corpus"], ["rarity", "token"], "place", drop=["rarity"]
    )
    ranked_df = materialize(
        ranked_df.selectExpr("token", "n", "place - 1 AS rank"), "vocabulary"
    )
    histogram = ranked_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    ranks = ranked_df.drop("n")
    in_head = col("rank") < head_size
    head = ranks.where(in_head).toArrow().sort_by("token")
    return Vocabulary(
        head=VocabularyHead(
            head["token"].to_numpy(), head["rank"].to_numpy().astype(_HEAD_RANK_DTYPE)
        ),
        tail=ranks.where(~in_head),
        counts=histogram["n"].to_numpy(),
        n_tokens=histogram["count"].to_numpy(),
    )


def map_ranks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    metric_fn: Callable[[np.ndarray, np.ndarray], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply `metric_fn` to each row's token ranks, returning `doc_id` and the `output_ddl` columns.

    `metric_fn` receives the concatenated ranks of a batch of texts and the offsets that delimit them.
    Out-of-vocabulary tokens get the highest rank plus one.
    """
    keyed_df = docs.select(document_key(), sanitize_text().alias("text"))
    head_ranks = map_texts(
        keyed_df, vocabulary.head.split, "ranks binary, rare array<long>"
    )
    head_ranks = materialize(head_ranks, "head-ranks")
    rare_tokens = head_ranks.drop("ranks")
    rare_ranks = _lookup_rare_token_ranks(rare_tokens, vocabulary)
    # Cast first: a cast inside the join would hide its partitioning and cause an extra shuffle.
    texts = head_ranks.select(
        col("document").cast(rare_ranks.schema["document"].dataType), "ranks"
    )
    joined_df = join_with_salting(
        texts, rare_ranks, "document", hot=partial(hot_keys, rare_tokens, ["document"])
    )
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(output_ddl)])

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "ranks"):
            data, offsets = get_text_buffers(batch["ranks"])
            ranks = data.view(_HEAD_RANK_DTYPE).astype(np.int64)
            ranks[ranks < 0] = batch["rare"].flatten().to_numpy()
            results = metric_fn(ranks, offsets // _HEAD_RANK_DTYPE.itemsize)
            yield pa.record_batch([batch["doc_id"], *results], schema.names)

    return joined_df.select("document.doc_id", "ranks", "rare").mapInArrow(
        compute_metrics, schema
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' hashes, each word's index into them, and each text's word offset."""
    words, text_indices = split_words(texts)
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    tokens = np.fromiter(
        map(xxh64_intdigest, unique_words), "<u8", len(unique_words)
    ).view(TOKEN_DTYPE)
    return (
        tokens,
        words.indices.to_numpy(),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _lookup_rare_token_ranks(
    rare_tokens: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Replace the `rare` tokens of each distinct `document` with their ranks, preserving order."""
    tokens = rare_tokens.distinct().selectExpr(
        "document", "posexplode(rare) AS (at, token)"
    )
    rank = coalesce("rank", lit(int(vocabulary.n_tokens.sum()))).alias("rank")
    ranks = (
        join_lookup(tokens, vocabulary.tail, ["token"], ["document", "at"], "left")
        .groupBy("document")
        .agg(sort_array(collect_list(struct("at", rank)))["rank"].alias("rare"))
    )
    return materialize(ranks, "rare-ranks")
