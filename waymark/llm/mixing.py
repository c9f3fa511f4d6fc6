"""Resample a corpus to target domain weights using soft domain assignments.

A document's source is a poor proxy for its content, so a classifier distributes each document's
tokens across the domains. Each document then gets its own sampling rate, fitted so that every
domain's expected token count meets its target. Uses only DataFrame operations.
"""

import itertools
import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from waymark.llm.domains import DomainClassifier
from waymark.llm.rows import repeat_rows, uniform_hash
from waymark.storage.scratch import materialize

TOLERANCE = 1e-5
MAX_STEPS = 200
CHECKPOINT_INTERVAL = 10
# A small fraction of each domain's tokens is spread thinly across other domains' documents, so it
# is excluded when expanding the budget.
USABLE_SUPPLY_FRACTION = 0.97


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    max_steps: int | None = MAX_STEPS,
    seed: int = 0,
    max_budget_share: float | None = None,
) -> DataFrame:
    """Compute per-row sampling rates for a mix of `budget_share` times the tokens in `docs`.

    Each output row has `document`, `n_tokens`, `posteriors` by domain, `rate` (0 to `max_rate`)
    and `copies`, the rate after seeded stochastic rounding. Two more columns describe the overall
    fit: `residual`, the largest deviation from a domain's target as a fraction of the corpus's
    tokens, and `converged`, whether the rates are optimal. A warning is issued if the fit reaches
    `max_steps` without converging; pass None to run until convergence.

    `targets` are relative weights. Classifier domains missing from it get weight 0, and the weight
    of a domain with no tokens is redistributed to the others. A domain with too few tokens gets as
    close to its target as `max_rate` allows. If no weighted domain has tokens, all rates are equal.

    If `max_budget_share` is set, the budget expands from `budget_share` towards it as far as every
    domain can still meet its target, so that no more text is discarded than the targets require.

    Null and empty texts have zero tokens and get the rate of a document whose posteriors equal the
    prior. Texts are never truncated. Equal posteriors give equal rates. Duplicate rows are each
    counted and get the same result. Null ids are kept, other columns are ignored, and empty input
    produces no rows.
    """
    if min(targets.values(), default=0) < 0 or budget_share < 0 or max_rate <= 0:
        raise ValueError(
            "weights and the budget must not be negative, nor max_rate zero"
        )
    rates_df = materialize(classifier.posteriors(docs), "posteriors")
    token_sums = _domain_token_sums(len(classifier.domains), lit(1.0))
    domain_tokens = rates_df.agg(*token_sums).first() if token_sums else ()
    weights = [
        targets.get(domain, 0.0) if tokens else 0.0
        for domain, tokens in zip(classifier.domains, domain_tokens)
    ]
    rates_df = rates_df.withColumn("rate", lit(float(min(budget_share, max_rate))))
    residual, converged = 0.0, True
    if sum(weights):
        shares = [weight / sum(weights) for weight in weights]
        bottleneck_budget = min(
            tokens / share for tokens, share in zip(domain_tokens, shares) if share
        )
        expanded_budget = min(
            USABLE_SUPPLY_FRACTION * max_rate * bottleneck_budget,
            (max_budget_share or 0) * sum(domain_tokens),
        )
        budget = max(budget_share * sum(domain_tokens), expanded_budget)
        target_tokens = [budget * share for share in shares]
        rates_df, residual, converged = _fit_rates(
            rates_df, domain_tokens, target_tokens, max_rate, max_steps
        )
    if not converged:
        message = f"the mix has not converged in {max_steps} steps; its residual is {residual:.2g}"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    domains = array([lit(domain) for domain in classifier.domains]).cast(
        "array<string>"
    )
    return rates_df.select(
        "document",
        "n_tokens",
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform_hash("document", lit(seed)))
        .cast("int")
        .alias("copies"),
        lit(residual).alias("residual"),
        lit(converged).alias("converged"),
    )


def sample_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, by its copy count from `plan_mix`.

    Rows are matched on id and text, including nulls, and texts are never truncated. Duplicate rows
    each get the same number of copies; distinct rows with equal rates are sampled independently.
    Any column names are allowed, and empty input produces no rows.
    """
    return repeat_rows(docs, plan)


def _fit_rates(
    rates_df: DataFrame,
    domain_tokens: Sequence[float],
    target_tokens: Sequence[float],
    max_rate: float,
    max_steps: int | None,
) -> tuple[DataFrame, float, bool]:
    """Minimize sum((expected - target)^2 / domain_tokens) by projected gradient descent.

    With documents weighted by token count the curvature is at most 1, so a step size of 1 always
    descends. The change in rates then equals the projected gradient, which is zero only at the
    minimum. Each step runs one aggregation that collects its norm and one value per domain.

    Returns the rows with fitted rates, the residual, and whether the norm reached `TOLERANCE`.
    """
    token_sums = _domain_token_sums(len(target_tokens), col("rate"))
    squared_norm_expr = F.sum(
        col("n_tokens") * F.pow(col("rate") - col("last_rate"), 2)
    )
    expected_tokens, converged = rates_df.agg(*token_sums).first(), False
    for step in itertools.islice(itertools.count(1), max_steps):
        gradient = sum(
            col("posteriors")[i] * ((expected_tokens[i] - target_tokens[i]) / tokens)
            for i, tokens in enumerate(domain_tokens)
            if tokens
        )
        projected_rate = least(
            greatest(col("rate") - gradient, lit(0.0)), lit(max_rate)
        )
        rates_df = rates_df.withColumns(
            {"last_rate": col("rate"), "rate": projected_rate}
        )
        if step % CHECKPOINT_INTERVAL == 0:
            rates_df = materialize(rates_df, "rates")
        squared_norm, *expected_tokens = rates_df.agg(
            squared_norm_expr, *token_sums
        ).first()
        if converged := math.sqrt(squared_norm / sum(domain_tokens)) <= TOLERANCE:
            break
    residual = max(
        abs(tokens - target) for tokens, target in zip(expected_tokens, target_tokens)
    ) / sum(domain_tokens)
    return rates_df, residual, converged


def _domain_token_sums(n_domains: int, rate: Column) -> list[Column]:
    weighted_tokens = (
        rate * col("n_tokens") * col("posteriors")[i] for i in range(n_domains)
    )
    return [coalesce(F.sum(tokens), lit(0.0)) for tokens in weighted_tokens]
