"""Minimum covariance determinant estimates (Rousseeuw and Van Driessen, 1999) for many groups.

A concentration step (C-step) re-estimates a group from the fraction of its vectors nearest to the
current estimate, which reduces the determinant until outliers no longer affect the fit. A single
aggregation runs the step for all groups: vectors are pre-aggregated into narrow distance bins, so
a group of any size reaches its task as a few hundred rows.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log

from waymark.operators.joins import join_lookup
from waymark.storage.scratch import materialize

SUPPORT_FRACTION = 0.75
MAX_STEPS = 20
LOG_DET_TOLERANCE = 0.01
BINS_PER_LOG_UNIT = 16

_ESTIMATE_SCHEMA = (
    "group string, n long, center array<double>, whitening array<double>, "
    "log_det double, change double"
)


def fit_mcd(
    vectors_df: DataFrame,
    min_spreads: Sequence[float],
    support: float = SUPPORT_FRACTION,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Estimate the `center` and `whitening` matrix of `vector` for each `group`, of any size `n`.

    Estimates are initialised from the group's medians and quartiles, and every step uses all
    vectors. `min_spreads` are per-component standard deviations added to the estimate. They keep
    the covariance non-singular when most of a group has identical values. `vectors_df` is scanned
    once per step.
    """
    n_dims = len(min_spreads)
    index_pairs = zip(*np.tril_indices(n_dims))
    moments = [f"sum(vector[{i}])" for i in range(n_dims)]
    moments += [f"sum(vector[{i}] * vector[{j}])" for i, j in index_pairs]
    distance_bin = floor(
        log(squared_mahalanobis_distance(n_dims) + 1e-3) * BINS_PER_LOG_UNIT
    )
    run_step = partial(
        _run_concentration_step, min_spreads=np.array(min_spreads), support=support
    )

    estimates_df = materialize(
        _compute_initial_estimates(vectors_df, min_spreads), "estimates"
    )
    for _ in range(max_steps):
        bins_df = (
            join_lookup(vectors_df, estimates_df, ["group"], ["vector"])
            .groupBy("group", distance_bin.alias("bin"))
            .agg(
                count("*").alias("n"),
                expr(f"array({', '.join(moments)}) AS moments"),
                F.max("log_det").alias("log_det"),
            )
        )
        updated_df = bins_df.groupBy("group").applyInArrow(
            lambda bins: run_step(bins), _ESTIMATE_SCHEMA
        )
        estimates_df = materialize(updated_df, "estimates")
        if estimates_df.where(col("change") > LOG_DET_TOLERANCE).isEmpty():
            break
    return estimates_df.select("group", "n", "center", "whitening")


def shrink_estimates(
    estimates: Sequence[Mapping], prior_rows: float
) -> dict[str, np.ndarray]:
    """Return the shrunk `center` and `whitening` of the innermost of several nested groups.

    `estimates` are ordered from outermost to innermost. Each is pooled with its parent group's
    estimate, which is weighted as `prior_rows` vectors. Precision matrices are pooled instead of
    covariances, because an outlier can inflate the covariance of a tiny group without bound but
    can remove at most that group's share of the precision.
    """
    precision = weighted_center = 0
    for level, estimate in enumerate(estimates):
        whitening = np.reshape(estimate["whitening"], (len(estimate["center"]), -1))
        weight = estimate["n"] / (estimate["n"] + prior_rows) if level else 1
        weighted_precision = weight * whitening.T @ whitening
        precision = weighted_precision + (1 - weight) * precision
        weighted_center = (
            weighted_precision @ estimate["center"] + (1 - weight) * weighted_center
        )
    covariance = np.linalg.inv(precision)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    return {"center": covariance @ weighted_center, "whitening": whitening.ravel()}


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from the estimate in the same row."""

    def whitened_sql(i: int) -> str:
        terms = (
            f"whitening[{i * n_dims + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        return " + ".join(terms)

    return expr(" + ".join(f"pow({whitened_sql(i)}, 2)" for i in range(n_dims)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile (Wilson-Hilferty: the cube root is nearly normal)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _compute_initial_estimates(
    vectors_df: DataFrame, min_spreads: Sequence[float]
) -> DataFrame:
    """Compute initial estimates from each group's medians and interquartile ranges.

    Rounding limits the number of distinct values that the exact percentile holds in memory.
    """
    components = range(len(min_spreads))
    quartiles = [
        expr(
            f"percentile(rint(vector[{i}] / {spread / 8}D) * {spread / 8}D, array(0.25, 0.5, 0.75))"
        ).alias(f"q{i}")
        for i, spread in enumerate(min_spreads)
    ]
    whitening = (
        f"1 / hypot((q{i}[2] - q{i}[0]) / 1.349, {min_spreads[i]})" if i == j else "0D"
        for i in components
        for j in components
    )
    return (
        vectors_df.groupBy("group")
        .agg(count("*").alias("n"), *quartiles)
        .selectExpr(
            "group",
            "n",
            f"array({', '.join(f'q{i}[1]' for i in components)}) AS center",
            f"array({', '.join(whitening)}) AS whitening",
            "double('Infinity') AS log_det",
        )
    )


def _run_concentration_step(
    bins: pa.Table, min_spreads: np.ndarray, support: float
) -> pa.Table:
    """Compute one group's next estimate. The bin at the support cutoff gets a fractional weight."""
    bins = bins.sort_by("bin")
    n_dims = len(min_spreads)
    counts = bins["n"].to_numpy()
    n_support = support * counts.sum()
    weights = np.clip((n_support - (counts.cumsum() - counts)) / counts, 0, 1)
    center, products = np.split(
        weights @ np.stack(bins["moments"].to_numpy()) / n_support, [n_dims]
    )
    second_moments = np.zeros((n_dims, n_dims))
    second_moments[np.tril_indices(n_dims)] = second_moments.T[
        np.tril_indices(n_dims)
    ] = products
    # Consistency correction: truncating a normal sample shrinks its covariance by this factor.
    cutoff = chi_square_quantile(support, n_dims)
    correction = (
        _wilson_hilferty_distribution(n_dims + 2).cdf(
            (cutoff / (n_dims + 2)) ** (1 / 3)
        )
        / support
    )
    cholesky_factor = np.linalg.cholesky(
        (second_moments - np.outer(center, center)) / correction
        + np.diag(min_spreads**2)
    )
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "group": bins["group"][:1],
            "n": [counts.sum()],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "change": [bins["log_det"][0].as_py() - log_det],
        }
    )
