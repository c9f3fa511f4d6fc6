"""Collocation mining: find phrases whose words occur together far more often than apart.

The corpus is scanned once to build a dictionary of distinct chunks and their frequencies
(`prefix_free_parse`), which deduplicates copies, near-duplicates and shared passages. Phrases are
then counted within the distinct chunks, weighted by chunk frequency, one length at a time. An
n-gram can only be frequent if its (n-1)-word prefix and suffix both are (Apriori pruning), which
drops most rare phrases before the shuffle. Counts are keyed by phrase text and are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from waymark.llm.batches import map_texts, get_text_buffers, split_text_batches
from waymark.llm.prefix_free_parse import Words, owned_phrase_starts, parse_chunks
from waymark.llm.rows import sanitize_text
from waymark.operators.joins import join_lookup, union_all
from waymark.storage.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
WORDS_PER_CHUNK = 24

MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_PHRASE = 12
# Size of the bitmaps produced by Spark's `bitmap_construct_agg`.
_BITMAP_BITS = 1 << 15
_RANKING_GROUPS = 256


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter over phrases, with false positives but no false negatives.

    Its size is capped at `MAX_FILTER_BITS`. A more saturated filter prunes fewer rows before the
    shuffle but does not affect the counts.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, n_words: int) -> "Sieve":
        """Build a filter from the `phrase` column, where each phrase has `n_words` words."""
        target_bits = min(
            phrases.count() * _FILTER_BITS_PER_PHRASE, MAX_FILTER_BITS - 1
        )
        bitmaps = np.zeros(
            (target_bits // _BITMAP_BITS + 1, _BITMAP_BITS // 8), np.uint8
        )
        n_bits = np.uint64(bitmaps.size * 8)

        def hash_to_slots(texts: pa.Array) -> list[np.ndarray]:
            words = Words.of_texts(texts)
            return [words.hashes(n_words)[words.firsts[:-1]] % n_bits]

        bucket_bitmaps = (
            map_texts(phrases.select("phrase"), hash_to_slots, "slot long", "phrase")
            .groupBy(expr(f"slot DIV {_BITMAP_BITS}"))
            .agg(expr(f"bitmap_construct_agg(slot % {_BITMAP_BITS})"))
        )
        for bucket, bitmap in bucket_bitmaps.collect():
            bitmaps[bucket] = np.frombuffer(bitmap, np.uint8)
        return cls(bitmaps.ravel())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the phrase hashes that might be in the filter."""
        slots = (hashes % np.uint64(len(self.bits) * 8)).astype(np.int64)
        return (self.bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
    words_per_chunk: int = WORDS_PER_CHUNK,
) -> DataFrame:
    """Return each language's `top` phrases of 2 to `max_words` words with count >= `min_count`.

    Words are split on spaces and tabs, with A-Z lowercased. Phrases never span a line break or any
    of `.,;:!?`. `a` is the phrase count, including overlaps, and `n` is the total word count of its
    `lang`. For a two-way split whose parts have counts `l` and `r`, the score is
    floor(1,000,000 * a^2 / (l * r)). `score` is the minimum over all splits, with ties going to the
    first split. A phrase is dropped if a single longer phrase accounts for at least
    `nested_percent` percent of its count. `rank` orders by `score` and `a` descending, then by
    `phrase`.

    A null language becomes 'und'. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are each counted. Only `text` and `lang` are read. Empty input gives empty
    output.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    dictionary = chunk_dictionary(docs, max_words - 1, words_per_chunk)
    counts = find_frequent_phrases(dictionary, max_words, min_count)
    scored = _score_weakest_splits(
        _filter_nested_phrases(counts, nested_percent), counts
    )
    totals = dictionary.groupBy("lang").agg(expr("sum(frequency * n_owned) AS n"))
    ranked = _rank_top_phrases(materialize(scored, "scores"), top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def chunk_dictionary(docs: DataFrame, window: int, words_per_chunk: int) -> DataFrame:
    """Return each distinct `chunk` per `lang` with its `frequency` and `n_owned`.

    `n_owned` is the number of leading words that are attributed to the chunk.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            row_indices, chunks, n_owned = parse_chunks(
                Words.of_texts(batch["text"]), window, words_per_chunk
            )
            langs = batch["lang"].take(row_indices)
            yield pa.record_batch({"lang": langs, "chunk": chunks, "n_owned": n_owned})

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    dictionary = (
        docs.select(lang.alias("lang"), sanitize_text().alias("text"))
        .mapInArrow(split_into_chunks, "lang string, chunk string, n_owned long")
        .groupBy("lang", "chunk", "n_owned")
        .agg(expr("count(*) AS frequency"))
    )
    return materialize(dictionary, "chunks")


def find_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return `lang`, `phrase`, `n_words` and count `a` for frequent n-grams, including unigrams.

    The dictionary must have been built with a window of at least `max_words` - 1 words.
    """
    levels = []
    for n_words in range(1, max_words + 1):
        shorter = Sieve.of(levels[-1], n_words - 1) if levels else None
        count_fn = partial(_count_phrases, n_words=n_words, shorter=shorter)
        level = (
            dictionary.mapInArrow(count_fn, "lang string, phrase string, a long")
            .groupBy("lang", "phrase")
            .agg(expr("sum(a) AS a"), lit(n_words).alias("n_words"))
            .where(col("a") >= min_count)
        )
        levels.append(materialize(level, "phrases"))
    return union_all(levels)


def _count_phrases(
    batches: Iterator[pa.RecordBatch], n_words: int, shorter: Sieve | None
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "chunk"):
        chunks = Words(*get_text_buffers(batch["chunk"]))
        starts = owned_phrase_starts(chunks, batch["n_owned"].to_numpy(), n_words)
        if shorter:
            may_be_frequent = shorter.passes(chunks.hashes(n_words - 1))
            starts = starts[may_be_frequent[starts] & may_be_frequent[starts + 1]]
        phrases = chunks.spans(starts, starts + n_words, with_gap=False)
        langs, weights = (
            batch.select(["lang", "frequency"]).take(chunks.owners[starts]).columns
        )
        occurrences = pa.table({"lang": langs, "phrase": phrases, "a": weights})
        sums = occurrences.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("a", "sum")]
        )
        yield from sums.rename_columns({"a_sum": "a"}).combine_chunks().to_batches()


def _filter_nested_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Keep multi-word phrases unless one longer phrase covers `percent` percent of their count.

    Checking one-word extensions is enough, since no longer containing phrase can be more frequent.
    """
    subphrases = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    nested_counts = (
        counts.where("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(expr("max(a) AS nested"))
    )
    phrases = counts.where("n_words > 1").join(
        nested_counts, ["lang", "phrase"], "left"
    )
    return phrases.where(f"nested IS NULL OR 100 * nested < {percent} * a").drop(
        "nested"
    )


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each phrase's `score`, `l` and `r` at its lowest-scoring split.

    Common words appear in many phrases and skew the join, so those keys are salted.
    """
    parts = phrases.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "cut",
        """posexplode(array(substring_index(phrase, ' ', cut),
                            substring_index(phrase, ' ', cut - n_words))) AS (side, part)""",
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "a AS f")
    score = f"{SCORE_SCALE} * CAST(a AS DECIMAL(38)) * a DIV (CAST(l AS DECIMAL(38)) * r) AS score"
    return (
        join_lookup(
            materialize(parts, "parts"), part_counts, ["lang", "part"], ["phrase"]
        )
        .groupBy("lang", "phrase", "a", "cut")
        .agg(expr("max(if(side = 0, f, 0)) AS l"), expr("max(if(side = 1, f, 0)) AS r"))
        .groupBy("lang", "phrase", "a")
        .agg(expr(f"min(struct({score}, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r")
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank each language's `top` phrases without sorting a whole language in one task.

    The phrase ranked `top` in any subset gives a threshold that all true top phrases meet. Using
    the best few phrases from many hash buckets as that subset makes the threshold tight enough to
    filter out almost all other phrases.
    """

    def top_n_per_group(df: DataFrame, partition_by: str, n_rows: int) -> DataFrame:
        rank = expr(f"row_number() OVER (PARTITION BY {partition_by} ORDER BY place)")
        return df.withColumn("rank", rank).where(col("rank") <= n_rows)

    with_sort_key = scored.selectExpr("*", "struct(-score, -a, phrase) AS place")
    bucket_keys = f"lang, pmod(xxhash64(phrase), {_RANKING_GROUPS})"
    candidates = top_n_per_group(
        top_n_per_group(with_sort_key, bucket_keys, 2 * top // _RANKING_GROUPS + 1),
        "lang",
        top,
    )
    thresholds = materialize(
        candidates.where(f"rank = {top}").selectExpr("lang", "place AS bar"), "bars"
    )
    with_threshold = join_lookup(
        with_sort_key, thresholds, ["lang"], ["phrase"], "left"
    )
    ranked = top_n_per_group(
        with_threshold.where("bar IS NULL OR place <= bar"), "lang", top
    )
    return ranked.withColumn("rank", col("rank").cast("long"))
