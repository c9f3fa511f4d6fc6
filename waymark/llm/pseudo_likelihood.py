"""Score documents by the pseudo-likelihood of tokens given their two-sided context (Besag, 1975).

Tokens are whitespace-separated words hashed to 64 bits. A token's probability is the probability of
its frequency class, predicted by the window network, times its share of that class from exact
corpus counts. Training also covers every token: documents are hash-partitioned into groups of about
`TOKENS_PER_GROUP` tokens, each group trains a replica of the network, and the replicas are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, pmod, xxhash64

from waymark.llm import window_network as network
from waymark.llm.adam import Adam
from waymark.llm.batches import map_texts, get_text_buffers, split_text_batches
from waymark.llm.rows import uniform_hash
from waymark.llm.vocabulary import (
    HEAD_SIZE,
    Vocabulary,
    build_vocabulary,
    map_ranks,
    pack_slices,
)
from waymark.llm.window_network import N_CLASSES, EMBEDDING_DIM, N_INPUTS, WINDOW_RADIUS
from waymark.storage.scratch import create_scratch_folder, scratch_scope
from waymark.storage.tables import Table

SEQUENCE_LENGTH = 64
SEQUENCES_PER_STEP = 64
LEARNING_RATE = 0.01
# The averaged model learns about as much as a single replica, so each needs enough data on its own.
TOKENS_PER_GROUP = 1_000_000
# Corpus fractions at which replicas are averaged: more often early in training, when they diverge.
AVERAGING_POINTS = (0, 1 / 16, 1 / 4, 1)
# An out-of-vocabulary token is scored as one extra word, rarer than any in the corpus.
UNSEEN_TOKEN_PSEUDOCOUNT = 0.5

_ENCODED_TOKEN_DTYPE = np.dtype([("input", "<u2"), ("class", "u1")])


@dataclass(frozen=True)
class FrequencyClasses:
    """The starting rank and count of each level (a run of equally frequent tokens) and each class."""

    level_starts: np.ndarray
    level_counts: np.ndarray
    class_starts: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_tokens: np.ndarray) -> "FrequencyClasses":
        """Bin tokens into classes of equal probability mass, so a frequent token gets its own class.

        `n_tokens[i]` tokens occur `counts[i]` times each, with `counts` in descending order. If
        there are fewer tokens than classes, the trailing classes are omitted.
        """
        counts = np.append(counts, UNSEEN_TOKEN_PSEUDOCOUNT)
        n_tokens = np.append(n_tokens, 1)
        ranks = np.append(0, n_tokens.cumsum())
        cum_counts = np.append(0, (counts * n_tokens).cumsum())
        starts = [0]
        for n_remaining in range(N_CLASSES, 1, -1):
            assigned_mass = np.interp(starts[-1], ranks, cum_counts)
            start = math.ceil(
                np.interp(
                    assigned_mass + (cum_counts[-1] - assigned_mass) / n_remaining,
                    cum_counts,
                    ranks,
                )
            )
            # A class containing only the unseen token would be trained to zero probability.
            if start < ranks[-2]:
                starts.append(start)
        totals = np.diff(np.interp([*starts, ranks[-1]], ranks, cum_counts))
        return cls(ranks[:-1], counts, np.array(starts), totals)

    def log_class_shares(self) -> np.ndarray:
        """Return the log of each class's share of the corpus, using 1e-9 for omitted classes."""
        shares = self.class_counts / self.class_counts.sum()
        return np.log(
            np.pad(shares, (0, N_CLASSES - len(shares)), constant_values=1e-9)
        )

    def classify(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rank's class and its log-probability within that class."""
        classes = np.searchsorted(self.class_starts, ranks, side="right") - 1
        counts = self.level_counts[
            np.searchsorted(self.level_starts, ranks, side="right") - 1
        ]
        return classes, np.log(counts / self.class_counts[classes])


@dataclass(frozen=True)
class MaskedModel:
    """A trained model, valid only within its `scratch_scope` as the vocabulary is a scratch table."""

    vocabulary: Vocabulary
    classes: FrequencyClasses
    parameters: np.ndarray


def fit_masked_model(
    docs: DataFrame, epochs: int = 1, seed: int = 0, head_size: int = HEAD_SIZE
) -> MaskedModel:
    """Build a vocabulary from the `text` column and train for `epochs` epochs. Scans `docs` twice.

    The model is deterministic regardless of input partitioning. Duplicate rows count each time.
    A corpus without tokens yields a model in which all tokens are equally likely. The `head_size`
    most frequent tokens are held in memory by each task, and the rest are looked up with a join.
    """
    return _fit(docs, epochs, seed, head_size)[0]


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row.

    `log_likelihood` is the sum of the tokens' conditional log-probabilities. `perplexity` is
    exp(-log_likelihood / n_tokens), which is lower for more predictable text. A null or empty text
    has log-likelihood 0 and null perplexity. Texts are never truncated, and identical texts get the
    same scores up to rounding. Null ids and duplicate rows are preserved, extra columns are
    ignored, and empty input returns an empty result.
    """
    return _score_encoded(
        _encode_documents(docs, model.vocabulary, model.classes), model.parameters
    )


def fit_and_score(
    docs: DataFrame, epochs: int = 1, seed: int = 0, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Run `fit_masked_model` and `score_documents` on the same rows, encoding them only once."""
    model, encoded = _fit(docs, epochs, seed, head_size)
    return _score_encoded(encoded, model.parameters)


class _TokenSequences:
    """Texts packed into fixed-length sequences, separated by `WINDOW_RADIUS` padding tokens."""

    def __init__(self, texts: pa.Array):
        data, bounds = get_text_buffers(texts)
        self.tokens = data.view(_ENCODED_TOKEN_DTYPE)
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(bounds) // _ENCODED_TOKEN_DTYPE.itemsize
        )
        self.places = np.arange(len(self.tokens)) + WINDOW_RADIUS * self.owners
        padded_length = (
            self.places.max(initial=0) // SEQUENCE_LENGTH + 1
        ) * SEQUENCE_LENGTH

        def scatter(values, dtype) -> np.ndarray:
            padded = np.zeros(padded_length, dtype)
            padded[self.places] = values
            return padded

        inputs = np.pad(scatter(self.tokens["input"], int), WINDOW_RADIUS)
        self.inputs = sliding_window_view(inputs, SEQUENCE_LENGTH + 2 * WINDOW_RADIUS)[
            ::SEQUENCE_LENGTH
        ]
        self.targets = scatter(self.tokens["class"], int).reshape(-1, SEQUENCE_LENGTH)
        self.weights = scatter(1, np.float32).reshape(-1, SEQUENCE_LENGTH)

    def steps(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of (inputs, targets, weights) in the given sequence order."""
        for start in range(0, len(order), SEQUENCES_PER_STEP):
            indices = order[start : start + SEQUENCES_PER_STEP]
            yield self.inputs[indices], self.targets[indices], self.weights[indices]


def _fit(
    docs: DataFrame, epochs: int, seed: int, head_size: int
) -> tuple[MaskedModel, DataFrame]:
    """Train a model and return it along with the encoded training documents."""
    vocabulary = build_vocabulary(docs, head_size)
    classes = FrequencyClasses.of(vocabulary.counts, vocabulary.n_tokens)
    table = Table(docs.sparkSession, create_scratch_folder(docs.sparkSession, "tokens"))
    # The intermediate lookup data takes more disk than the result, so free it before training.
    with scratch_scope():
        encoded = table.replace(_encode_documents(docs, vocabulary, classes))
    parameters = network.init_parameters(classes.log_class_shares(), seed)
    hashed_docs = encoded.select(
        uniform_hash("doc_id", "tokens").alias("turn"), "tokens"
    )
    n_tokens = vocabulary.counts @ vocabulary.n_tokens
    for round_index, (low, high) in enumerate(
        epochs * list(pairwise(AVERAGING_POINTS))
    ):
        round_docs = hashed_docs.where((col("turn") > low) & (col("turn") <= high))
        n_groups = max(1, round((high - low) * n_tokens / TOKENS_PER_GROUP))
        parameters = _train_and_average(
            round_docs, n_groups, parameters, (seed, round_index)
        )
    return MaskedModel(vocabulary, classes, parameters), encoded


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, classes: FrequencyClasses
) -> DataFrame:
    """Encode each row as `tokens` (input id and class pairs) and their summed `log_share`.

    Frequent tokens get their own input id, while rare tokens share ids. Id 0 is reserved for
    padding at document boundaries.
    """

    def encode(ranks: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        dict_array = pa.array(ranks).dictionary_encode()
        unique_ranks = dict_array.dictionary.to_numpy()
        indices = dict_array.indices.to_numpy()
        codes = np.empty(len(unique_ranks), _ENCODED_TOKEN_DTYPE)
        n_dedicated = N_INPUTS // 2
        codes["input"] = np.where(
            unique_ranks + 1 < n_dedicated,
            unique_ranks + 1,
            n_dedicated + unique_ranks % n_dedicated,
        )
        codes["class"], log_shares = classes.classify(unique_ranks)
        log_share_sums = [
            log_shares[indices[start:end]].sum() for start, end in pairwise(bounds)
        ]
        return [
            pa.array(pack_slices(codes.take(indices), bounds)),
            pa.array(log_share_sums),
        ]

    return map_ranks(docs, vocabulary, encode, "tokens binary, log_share double")


def _train_and_average(
    texts: DataFrame,
    n_groups: int,
    initial_parameters: np.ndarray,
    seed: tuple[int, ...],
) -> np.ndarray:
    """Train one replica per group from `initial_parameters` and return the token-weighted average.

    Each replica emits deltas only for the parameter rows it updated. It always includes the last
    row, so that row's summed weight is the total token count.
    """

    def train_replica(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng((*seed, group_key[0].as_py()))
        parameters = initial_parameters.copy()
        n_tokens = 0
        optimizer = Adam(parameters, LEARNING_RATE)
        for batch in split_text_batches(batches, "tokens"):
            sequences = _TokenSequences(batch["tokens"])
            n_tokens += len(sequences.tokens)
            for minibatch in sequences.steps(rng.permutation(len(sequences.targets))):
                optimizer.step(network.loss_gradient(parameters, *minibatch))
        if n_tokens:
            deltas = (parameters - initial_parameters).reshape(-1, EMBEDDING_DIM)
            row_indices = np.union1d(
                np.flatnonzero(deltas.any(axis=1)), len(deltas) - 1
            )
            delta_rows = pa.ListArray.from_arrays(
                np.arange(len(row_indices) + 1) * EMBEDDING_DIM,
                deltas[row_indices].ravel(),
            )
            weight = np.full(len(row_indices), float(n_tokens))
            yield pa.record_batch(
                {"at": row_indices, "weight": weight, "move": delta_rows}
            )

    weighted_sums = array(
        [expr(f"sum(weight * move[{dim}])") for dim in range(EMBEDDING_DIM)]
    )
    replica_deltas = (
        texts.withColumn("group", pmod(xxhash64("turn"), n_groups))
        .repartition(n_groups, "group")
        .sortWithinPartitions("group", "turn")
        .groupBy("group")
        .applyInArrow(train_replica, "at long, weight double, move array<float>")
        # A replica emits each row once, so map-side aggregation would only widen floats to doubles.
        .repartition("at")
    )
    totals = (
        replica_deltas.groupBy("at")
        .agg(weighted_sums.alias("move"), expr("sum(weight) AS weight"))
        .toArrow()
    )
    averaged = initial_parameters.reshape(-1, EMBEDDING_DIM).copy()
    if totals:
        n_tokens = totals["weight"].to_numpy().max()
        averaged[totals["at"].to_numpy()] += (
            np.stack(totals["move"].to_numpy()) / n_tokens
        )
    return averaged.ravel()


def _score_encoded(encoded: DataFrame, parameters: np.ndarray) -> DataFrame:
    scored = map_texts(
        encoded,
        lambda texts: _score_batch(texts, parameters),
        "n_tokens long, of_classes double",
        column="tokens",
    ).selectExpr("doc_id", "n_tokens", "of_classes + log_share AS log_likelihood")
    return scored.selectExpr(
        "*", "exp(-try_divide(log_likelihood, n_tokens)) AS perplexity"
    )


def _score_batch(texts: pa.Array, parameters: np.ndarray) -> list[np.ndarray]:
    sequences = _TokenSequences(texts)
    padded_log_probs = np.concatenate(
        [
            network.log_probabilities(parameters, inputs, targets).ravel()
            for inputs, targets, _ in sequences.steps(np.arange(len(sequences.targets)))
        ]
    )
    class_log_probs = padded_log_probs[sequences.places]
    return [
        np.bincount(sequences.owners, weights, len(texts))
        for weights in (None, class_log_probs)
    ]
