import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows
from waymark.llm.jobs import read_corpus_table, judge_documents
from waymark.llm.quality import evaluate_quality
from waymark.llm.robust import fit_mcd, shrink_estimates
from waymark.llm.text_statistics import STATISTICS, measure_texts

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_by_loop(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_table_text(seed, n_words=200):
    return generate_text(seed, n_words).replace(" ", "|| ")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aaabé|   \n\n\r\x1c\xa0", max_size=40), min_size=1, max_size=5)
)
def test_statistics_match_reference_implementation(texts):
    stats = dict(zip(STATISTICS, measure_texts(pa.array(["before", *texts])[1:])))
    assert list(zip(*(stats[name] for name in BASE_METRICS))) == list(
        map(base_by_loop, texts)
    )


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    clean = rng.multivariate_normal([5, -5], covariance, 4000)
    # These are multivariate outliers: neither component is extreme on its own.
    outliers = rng.normal([6.5, -6.5], 0.2, (1000, 2))
    groups = {
        "clean": clean,
        "spoilt": np.vstack([clean, outliers]),
        "small": clean[:9],
    }
    groups["constant"] = np.ones((20, 2))
    rows = [
        {"group": name, "vector": row}
        for name, points in groups.items()
        for row in points
    ]
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    estimates = {row.group: row for row in fit_mcd(vectors_df, [0.01, 0.01]).collect()}

    def mahalanobis(name, points):
        whitening = np.reshape(estimates[name].whitening, (2, 2))
        return np.linalg.norm((points - estimates[name].center) @ whitening.T, axis=1)

    assert estimates.keys() == groups.keys()
    assert np.mean(mahalanobis("clean", clean) ** 2) == pytest.approx(2, rel=0.1)
    assert estimates["spoilt"].center == pytest.approx([5, -5], abs=0.1)
    assert (
        np.quantile(mahalanobis("spoilt", clean), 0.99)
        < mahalanobis("spoilt", outliers).min()
    )
    assert mahalanobis("constant", np.array([[1, 1.01]])) == pytest.approx([1])


def test_mcd_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(0)
    clean = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], (5, 12))
    groups = np.concatenate([clean, rng.normal([6, -6], 1.5, (5, 4, 2))], axis=1)
    rows = [
        {"group": str(n), "vector": row}
        for n, group in enumerate(groups)
        for row in group
    ]

    estimates = fit_mcd(
        spark.createDataFrame(pa.Table.from_pylist(rows)), [1e-3, 1e-3]
    ).collect()

    assert len(estimates) == len(groups)
    for estimate in estimates:
        points = groups[int(estimate.group)]
        subsets = map(np.array, combinations(points, 12))
        best = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        centered = points - best.mean(axis=0)
        expected = np.sum(
            centered @ np.linalg.inv(np.cov(best.T, bias=True)) * centered, axis=1
        )
        actual = np.sum(
            (centered @ np.reshape(estimate.whitening, (2, 2)).T) ** 2, axis=1
        )
        # Variance of the central 75% of a bivariate normal, relative to the full distribution.
        variance_ratio = 1 - np.log(4) / 3
        assert estimate.center == pytest.approx(best.mean(axis=0))
        assert actual == pytest.approx(variance_ratio * expected, rel=0.03)


def test_shrinkage_decreases_with_group_size():
    prior = {"n": 1000, "center": [0.0], "whitening": [1.0]}
    sizes = np.array([0, 1, 8, 49, 50, 10**9])
    shrunk = [
        shrink_estimates([prior, {"n": n, "center": [10.0], "whitening": [1.0]}], 8)
        for n in sizes
    ]
    assert [estimate["center"][0] for estimate in shrunk] == pytest.approx(
        10 * sizes / (sizes + 8)
    )
    extreme = shrink_estimates(
        [prior, {"n": 2, "center": [1e6], "whitening": [1e-6]}], 8
    )
    assert [*extreme["center"], *extreme["whitening"]] == pytest.approx(
        [0, 0.8**0.5], abs=1e-5
    )


@pytest.mark.parametrize("n_clean", [6, 48, 49])
def test_rejects_low_quality_document_regardless_of_corpus_size(
    spark, tmp_path, n_clean
):
    docs = [document(n, generate_text(n, 100 + 5 * n)) for n in range(n_clean)]
    source = write_tables(
        tmp_path, documents=[*docs, document(-1, generate_table_text("junk"))]
    )
    rejected_df = (
        judge_documents(spark, source).where("NOT kept").select("doc_id", "base_failed")
    )
    assert rejected_df.collect() == [(-1, False)]


def test_quality_is_evaluated_per_source(spark, tmp_path):
    clean = [document(n, generate_text(n, 60 + 5 * n)) for n in range(100)]
    clean += [
        document(n, generate_table_text(n, n), source="tables") for n in range(100, 130)
    ]
    clean += [document(130, generate_text(130, 50), source="rare")]
    clean += [document(131, generate_text(1, lang="fr"), "fr")]
    low_quality = [
        *[document(n, generate_table_text("copied")) for n in range(200, 400)],
        document(400, generate_text(400).upper().replace(" ", "!! ")),
        document(401, generate_text(401), source="tables"),
        document(402, generate_text(402, 49)),
        document(403, generate_text(403, 100) + " again" * 101),
        document(404, generate_table_text(404), source="rare"),
    ]
    docs = clean + low_quality + EDGE_CASE_DOCUMENTS

    quality_df = evaluate_quality(frame(spark, tmp_path, documents=docs))

    assert_same_rows(
        quality_df.select("document.doc_id", *BASE_METRICS, "kept"),
        [
            (doc["doc_id"], *metrics, doc not in low_quality and metrics[0] >= 50)
            for doc in docs
            for metrics in [base_by_loop(doc["text"] or "")]
        ],
    )


def test_duplicate_lines_or_digits_alone_cause_rejection(spark, tmp_path):
    # Each helper generates normal synthetic prose with a single statistic perturbed.
    def with_duplicate_lines(n_copies):
        lines = [
            *generate_text("lines", 360).split("\n"),
            "then",
            "other",
            "anon",
            "here",
        ]
        return "\n".join(
            [*lines, *np.random.default_rng(0).choice(lines[-4:], n_copies)]
        )

    def with_digits(letters):
        return re.sub(f"[{letters}]", "7", generate_text("digits", 360))

    texts = [
        with_duplicate_lines(7),
        with_digits("t"),
        with_duplicate_lines(42),
        with_digits("thr"),
    ]
    texts += [generate_text(n, 200 + 3 * n) for n in range(100)]
    docs = [document(n, text) for n, text in enumerate(texts)]

    quality_df = evaluate_quality(frame(spark, tmp_path, documents=docs))

    rejected_df = quality_df.where("NOT kept").select("document.doc_id", "base_failed")
    assert_same_rows(rejected_df, [(2, False), (3, False)])


def test_quality_decisions_match_held_out_labels(spark, medium_export):
    quality_df = judge_documents(spark, medium_export).where("NOT base_failed")
    labelled_df = quality_df.join(
        read_corpus_table(spark, medium_export, "labels"), "doc_id"
    )
    outcomes = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert outcomes.keys() == {(1, True), (0, False)}
