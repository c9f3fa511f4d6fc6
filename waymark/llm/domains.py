"""A naive Bayes domain classifier over hashed word features, using only DataFrame operations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from waymark.llm.rows import document_key, sanitize_text, extract_words
from waymark.storage.scratch import materialize

NUM_FEATURES = 1 << 16
SMOOTHING = 0.5
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes model.

    `weights` has at most `NUM_FEATURES` rows: one `feature` each, with `log_likelihoods` by domain.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return each row's `document`, `n_tokens` (word count) and `posteriors` in domain order.

        Words are not independent, so the summed log-likelihood is divided by the square root of the
        word count. This keeps a mixed-domain text from being assigned entirely to one domain. Null
        or empty text gets the priors.
        """
        with_row_id = docs.select(
            document_key(), "text", monotonically_increasing_id().alias("row")
        )
        log_likelihood_sums = (
            F.sum(col("log_likelihoods")[i]) for i in range(len(self.domains))
        )
        scores = [
            prior + coalesce(try_divide(total, sqrt(count("feature"))), lit(0.0))
            for prior, total in zip(self.log_priors, log_likelihood_sums)
        ]
        return (
            _hash_word_features(with_row_id, "document", "row")
            .join(broadcast(self.weights), "feature", "left")
            # Group by flat keys rather than the struct so Spark can use its fast hash map.
            .groupBy("row", "document.doc_id", "document.digest")
            .agg(
                count("feature").alias("n_tokens"),
                _double_array(scores).alias("scores"),
            )
            .selectExpr(
                "*",
                "transform(scores, score -> exp(score - array_max(scores))) AS odds",
            )
            .selectExpr(
                "struct(doc_id, digest) AS document",
                "n_tokens",
                "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Fit a classifier for `domains` on the documents listed in `labels` (doc_id, domain).

    At most `max_examples` labels are sampled by a hash of `doc_id`. Labels are deduplicated, and
    those that are null, outside `domains` or match no document are ignored. Domains left with no
    training words are omitted from the classifier.
    """
    sample = (
        labels.where(col("domain").isin(*domains))
        .select("doc_id", "domain")
        .distinct()
        .orderBy(xxhash64("doc_id"), "domain")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    domain_counts = array([count_if(col("domain") == domain) for domain in domains])
    counts = materialize(
        _hash_word_features(examples, "domain")
        .dropna()
        .groupBy("feature")
        .agg(domain_counts.alias("counts")),
        "domain-counts",
    )
    n_features, *totals = counts.agg(
        count("*"), *(F.sum(col("counts")[i]) for i in range(len(domains)))
    ).first()
    nonzero_totals = {i: total for i, total in enumerate(totals) if total}
    log_likelihoods = [
        log((col("counts")[i] + SMOOTHING) / (total + SMOOTHING * n_features))
        for i, total in nonzero_totals.items()
    ]
    return DomainClassifier(
        domains=tuple(domains[i] for i in nonzero_totals),
        log_priors=tuple(
            math.log(total / sum(nonzero_totals.values()))
            for total in nonzero_totals.values()
        ),
        weights=counts.select(
            "feature", _double_array(log_likelihoods).alias("log_likelihoods")
        ),
    )


def _hash_word_features(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each text into one hashed `feature` per word, or one null if it has no words."""
    feature = when(col("word").isNotNull(), pmod(xxhash64("word"), NUM_FEATURES))
    words = docs.select(
        *passthrough_cols, explode_outer(extract_words(sanitize_text())).alias("word")
    )
    return words.select(*passthrough_cols, feature.alias("feature"))


def _double_array(values: list[Column]) -> Column:
    return array(values).cast("array<double>")
