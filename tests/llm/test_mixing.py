import re
from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    write_tables,
)
from waymark.llm.domains import fit_classifier
from waymark.llm.jobs import LANGUAGE_TARGETS, mix_domains
from waymark.llm.mixing import sample_mix, plan_mix

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]
DOCUMENTS = [
    document(n, generate_text(n, 60, LANGUAGES[n % 10]), LANGUAGES[n % 10])
    for n in range(2000)
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return frame(
        spark,
        tmp_path_factory.mktemp("mixing"),
        documents=DOCUMENTS + EDGE_CASE_DOCUMENTS,
    )


@pytest.fixture(scope="module")
def classifier(docs):
    labels = docs.where("doc_id < 500 OR doc_id > 9000").selectExpr(
        "doc_id", "lang AS domain"
    )
    return fit_classifier(
        docs, labels, ["en", "de", "fr", "never seen"], max_examples=100
    )


def expected_tokens(plan_rows, weight_col="rate"):
    totals = Counter()
    for row in plan_rows:
        totals.update(
            {
                domain: row[weight_col] * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    return totals


def mock_classifier(spark, tokens, posteriors):
    rows = [
        ((n, 0), int(t), p.tolist()) for n, (t, p) in enumerate(zip(tokens, posteriors))
    ]
    schema = "document struct<doc_id:long,digest:long>, n_tokens long, posteriors array<double>"
    posteriors_df = spark.createDataFrame(rows, schema).coalesce(1)
    return Mock(
        domains=tuple("abc"[: posteriors.shape[1]]), posteriors=lambda _: posteriors_df
    )


def brute_force_least_squares(domain_tokens, target_tokens, max_rate):
    """Return the optimal domain totals by trying each rate fixed at either bound or left free."""
    scale = domain_tokens.sum(axis=0) ** -0.5
    feasible_totals = []
    for rates in map(
        np.array, product([0, max_rate, np.nan], repeat=len(domain_tokens))
    ):
        is_free = np.isnan(rates)
        residual = (target_tokens - np.nan_to_num(rates) @ domain_tokens) * scale
        rates[is_free] = np.linalg.lstsq((domain_tokens[is_free] * scale).T, residual)[
            0
        ]
        if np.all((rates >= 0) & (rates <= max_rate)):
            feasible_totals.append(rates @ domain_tokens)
    return min(
        feasible_totals,
        key=lambda totals: np.linalg.norm((totals - target_tokens) * scale),
    )


def test_classifies_held_out_documents_without_python_udfs(docs, classifier, plan_of):
    posteriors = classifier.posteriors(docs)
    assert not re.search("Python|Arrow|Pandas|RDD", plan_of(posteriors))
    by_id = {row.document.doc_id: row.posteriors for row in posteriors.collect()}

    assert classifier.domains == ("en", "de", "fr")
    predictions = [
        classifier.domains[np.argmax(by_id[doc["doc_id"]])] for doc in DOCUMENTS[500:]
    ]
    assert predictions == [doc["lang"] for doc in DOCUMENTS[500:]]
    assert by_id[9001] == by_id[9002] == pytest.approx(np.exp(classifier.log_priors))


def test_mix_meets_target_shares(docs, classifier):
    plan = plan_mix(docs, classifier, {"en": 2, "de": 1, "fr": 1, "never seen": 5}, 0.8)
    rows = plan.collect()

    budget = 0.8 * sum(row.n_tokens for row in rows)
    target_tokens = {"en": budget / 2, "de": budget / 4, "fr": budget / 4}
    assert len(rows) == len(DOCUMENTS + EDGE_CASE_DOCUMENTS)
    assert expected_tokens(rows) == pytest.approx(target_tokens, rel=1e-3)
    assert expected_tokens(rows, "copies")["de"] == pytest.approx(
        target_tokens["de"], rel=0.05
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)

    mixed_df = sample_mix(docs, plan)
    copies = Counter()
    for row in rows:
        copies[row.document.doc_id] += row.copies
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == copies


def test_soft_membership_rates_are_clipped_at_zero(spark, docs):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 100, 300)
    posteriors = rng.dirichlet([0.4, 0.2, 0.2], 300)
    targets = {"a": 0.2, "b": 0.5, "c": 0.3}

    rows = plan_mix(docs, mock_classifier(spark, tokens, posteriors), targets).collect()

    target_tokens = {
        domain: weight * tokens.sum() for domain, weight in targets.items()
    }
    assert expected_tokens(rows) == pytest.approx(target_tokens, rel=2e-3)
    assert min(row.rate for row in rows) == 0 and len({row.rate for row in rows}) > 100


def test_scarce_domain_is_capped_at_max_rate(spark, docs):
    classifier = mock_classifier(spark, [90, 10], np.eye(2))
    plan = plan_mix(docs, classifier, {"a": 1, "b": 1}, max_rate=2.0)
    assert sorted(row.rate for row in plan.collect()) == pytest.approx([50 / 90, 2])


@pytest.mark.parametrize(
    ("tokens", "each"),
    [([70, 30], 0.97 * 30), ([50, 50], 45), ([95, 5], 20)],
    ids=[
        "as the scarcest allows",
        "no larger than the limit",
        "no smaller than the budget",
    ],
)
def test_budget_grows_while_targets_are_feasible(spark, docs, tokens, each):
    classifier = mock_classifier(spark, tokens, np.eye(2))
    plan = plan_mix(
        docs, classifier, {"a": 1, "b": 1}, 0.4, max_rate=1.0, max_budget_share=0.9
    )
    assert expected_tokens(plan.collect()) == pytest.approx(
        {"a": each, "b": min(each, tokens[1])}
    )


def test_rates_are_uniform_without_labels(docs):
    classifier = fit_classifier(
        docs, docs.selectExpr("doc_id", "lang AS domain").limit(0), ["en"]
    )
    assert {
        row.rate for row in plan_mix(docs, classifier, {"en": 1}, 0.5).collect()
    } == {0.5}


def test_infeasible_targets_converge_to_least_squares_optimum(spark, docs):
    rng = np.random.default_rng(0)
    tokens = rng.integers(20, 100, 6)
    posteriors = 0.8 * np.eye(3)[[0, 0, 0, 1, 1, 2]] + 0.2 * rng.dirichlet([1, 1, 1], 6)
    posteriors[[1, 2, 4]] = posteriors[[0, 0, 3]]
    classifier = mock_classifier(spark, tokens, posteriors)
    targets = {"a": 2, "b": 3, "c": 5}

    rows = plan_mix(docs, classifier, targets, max_rate=1.5, max_steps=None).collect()

    target_tokens = np.array([0.2, 0.3, 0.5]) * tokens.sum()
    optimum = brute_force_least_squares(
        tokens[:, None] * posteriors, target_tokens, 1.5
    )
    assert expected_tokens(rows) == pytest.approx(dict(zip(targets, optimum)), rel=1e-3)
    assert rows[0].converged and rows[0].residual > 0.1
    assert rows[0].residual == pytest.approx(
        np.abs(optimum - target_tokens).max() / tokens.sum(), rel=1e-3
    )


def test_warns_when_fit_does_not_converge(spark, docs):
    classifier = mock_classifier(spark, [50, 50], np.array([[0.7, 0.3], [0.3, 0.7]]))
    with pytest.warns(RuntimeWarning, match="not converged in 2 steps"):
        plan = plan_mix(docs, classifier, {"a": 0.6, "b": 0.4}, max_steps=2)
    assert plan.select("converged", "residual").first() == (
        False,
        pytest.approx(0.1 * 0.84**2),
    )


def test_job_meets_targets_with_edge_case_rows(spark, tmp_path):
    docs = DOCUMENTS + EDGE_CASE_DOCUMENTS
    labels = [{"doc_id": n, "quality": 1} for n in (*range(100), 9001, None)]

    rows = mix_domains(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    ).collect()

    assert Counter(row.doc_id for row in rows) == Counter(doc["doc_id"] for doc in docs)
    tokens_per_weight = sum(row.n_tokens for row in rows) / (1 - LANGUAGE_TARGETS["es"])
    for lang in set(LANGUAGES):
        total = sum(row.rate * row.n_tokens * row[f"share_{lang}"] for row in rows)
        assert total == pytest.approx(
            LANGUAGE_TARGETS[lang] * tokens_per_weight, rel=1e-3
        )
    assert all(row.converged and row.residual < 1e-4 for row in rows)
