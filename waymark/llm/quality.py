"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds that suit one language or source fail on another. Instead, each gets a robust
estimate of its mean and covariance, and documents are scored by their distance from that baseline.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, sqrt

from waymark.llm.batches import map_texts
from waymark.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from waymark.llm.rows import document_key, join_with_salting, repeat_rows, sanitize_text
from waymark.llm.text_statistics import STATISTICS, measure_texts
from waymark.operators.joins import join_lookup
from waymark.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_ALARM_RATE = 1e-6

# Maps each feature expression to a standard deviation expected even in a homogeneous source.
# The arcsine square root transform stabilizes the variance of a proportion. Most clean texts have
# almost no digits or repetition but some have a lot, so the last three values must be wider than
# the spread of a source's typical documents.
FEATURES = {
    "log(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_digits / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.14,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
# Weight of the parent group's prior: the minimum sample size for a full-rank covariance.
DEFAULT_PRIOR_ROWS = len(FEATURES) + 1

_ATTRIBUTES = ("lang", "source")
# Peer group keys at three levels: language and source, language only, and the whole corpus.
_PEER_GROUP_KEYS_SQL = (
    "transform(array(2, 1, 0), kept -> to_json(slice(origin, 1, kept)))"
)


def evaluate_quality(
    docs: DataFrame,
    prior_rows: float = DEFAULT_PRIOR_ROWS,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Compute statistics and a keep flag for each row of `docs` (doc_id, text, lang, source).

    Returns `document`, the `STATISTICS`, `base_failed`, `distance` and `kept`. A document fails the
    base rules if it has under 50 words or over half of them repeat. Otherwise it is kept unless its
    Mahalanobis `distance` is above the threshold that normal data exceeds at `false_alarm_rate`.

    Baselines are fitted on all documents that pass the base rules, with feature vectors deduplicated
    so that duplicates cannot skew them. A source's estimate is shrunk towards its language's, and
    that towards the corpus's, with each prior weighted as `prior_rows` documents. A source therefore
    gains its own baseline gradually as it grows, and the same method works for any corpus size.

    Null and empty texts have no words and fail. There is no maximum length. A null language or
    source forms its own group. Null ids are preserved, duplicate rows get the same result, the
    threshold is inclusive, extra columns are ignored, and empty input returns an empty result.
    """
    origin = array([col(name).cast("string") for name in _ATTRIBUTES]).alias("origin")
    texts = docs.select(
        document_key(*_ATTRIBUTES), origin, sanitize_text().alias("text")
    )
    doc_stats = materialize(
        map_texts(
            texts, measure_texts, ", ".join(f"{name} long" for name in STATISTICS)
        ),
        "text-statistics",
    ).selectExpr(
        "*",
        f"""n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words
            AS base_failed""",
        f"IF(base_failed, NULL, array({', '.join(FEATURES)})) AS vector",
    )
    max_distance = chi_square_quantile(1 - false_alarm_rate, len(FEATURES)) ** 0.5
    return (
        join_with_salting(
            doc_stats, _estimate_baselines(doc_stats, prior_rows), "origin"
        )
        .withColumn("distance", sqrt(squared_mahalanobis_distance(len(FEATURES))))
        .selectExpr(
            "document",
            *STATISTICS,
            "base_failed",
            "distance",
            f"NOT base_failed AND distance <= {max_distance} AS kept",
        )
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    copy_counts = evaluate_quality(docs).selectExpr(
        "document", "CAST(kept AS INT) AS copies"
    )
    return repeat_rows(docs, copy_counts, *_ATTRIBUTES)


def _estimate_baselines(doc_stats: DataFrame, prior_rows: float) -> DataFrame:
    """Estimate a baseline for each `origin`, shrunk towards those of its broader peer groups."""
    vectors = (
        doc_stats.where("NOT base_failed")
        .selectExpr(f"explode({_PEER_GROUP_KEYS_SQL}) AS group", "vector")
        .distinct()
    )
    estimates = fit_mcd(materialize(vectors, "vectors"), list(FEATURES.values()))
    peer_groups = (
        doc_stats.select("origin")
        .distinct()
        .selectExpr("origin", f"posexplode({_PEER_GROUP_KEYS_SQL}) AS (breadth, group)")
    )
    broadest_first_sql = (
        "sort_array(collect_list(struct(breadth, n, center, whitening)), false)"
    )
    estimates_by_origin = (
        join_lookup(peer_groups, estimates, ["group"], ["origin"])
        .groupBy("origin")
        .agg(expr(f"{broadest_first_sql} AS nested"))
    )

    def apply_shrinkage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_type = pa.list_(pa.float64())
        baseline_type = pa.struct({"center": vector_type, "whitening": vector_type})
        for batch in batches:
            baselines = pa.array(
                [
                    shrink_estimates(levels, prior_rows)
                    for levels in batch["nested"].to_pylist()
                ],
                baseline_type,
            )
            yield pa.record_batch(
                [batch["origin"], *baselines.flatten()],
                ["origin", *baseline_type.names],
            )

    schema = "origin array<string>, center array<double>, whitening array<double>"
    return materialize(estimates_by_origin.mapInArrow(apply_shrinkage, schema), "norms")
