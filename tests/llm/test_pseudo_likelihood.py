import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, frame, write_tables
from waymark.llm import window_network as network
from waymark.llm.jobs import score_fluency
from waymark.llm.pseudo_likelihood import (
    FrequencyClasses,
    fit_masked_model,
    score_documents,
)
from waymark.llm.vocabulary import build_vocabulary


def generate_markov_text(seed, n_words=200):
    """Generate tokens from a 30-word Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    states = np.cumsum([rng.randrange(30), *rng.choices([1, 7], k=n_words - 1)])
    return [f"w{state % 30}" for state in states]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    docs = [
        document(n, " ".join(generate_markov_text(n))) for n in range(2500)
    ] + EDGE_CASE_DOCUMENTS[:4]
    data_dir = tmp_path_factory.mktemp("walks")
    return fit_masked_model(frame(spark, data_dir, documents=docs))


@pytest.fixture
def score(spark, tmp_path, model):
    def collect_scores(docs):
        return score_documents(frame(spark, tmp_path, documents=docs), model).collect()

    return collect_scores


@pytest.fixture
def example():
    rng = np.random.default_rng(0)
    parameters = rng.normal(
        0, 0.3, len(network.init_parameters(np.zeros(network.N_CLASSES), 0))
    )
    return (
        parameters,
        rng.integers(0, 9, (3, 12)),
        rng.integers(0, network.N_CLASSES, (3, 8)),
    )


def test_loss_gradient_matches_finite_difference(example):
    parameters, inputs, targets = example
    rng = np.random.default_rng(1)
    weights = rng.random(targets.shape)
    step = rng.normal(0, 1e-7, len(parameters))
    loss_minus, loss_plus = (
        -(
            network.log_probabilities(parameters + delta, inputs, targets) * weights
        ).sum()
        for delta in (-step, step)
    )
    gradient = network.loss_gradient(parameters, inputs, targets, weights)
    assert loss_plus - loss_minus == pytest.approx(2 * gradient @ step, rel=1e-5)


def test_prediction_uses_bidirectional_context_and_masks_target_token(example):
    parameters, inputs, targets = example
    baseline = network.log_probabilities(parameters, inputs, targets)
    inputs[0, network.WINDOW_RADIUS + 4] = 100
    changed = ~np.isclose(
        baseline, network.log_probabilities(parameters, inputs, targets)
    )
    assert np.argwhere(changed).tolist() == [[0, 2], [0, 3], [0, 5], [0, 6]]


def test_within_class_probabilities_sum_to_one():
    _, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 100_000), return_counts=True
    )
    frequencies, n_tokens = np.unique(counts, return_counts=True)
    frequency_classes = FrequencyClasses.of(frequencies[::-1], n_tokens[::-1])
    classes, within_class_log_probs = frequency_classes.classify(
        np.arange(len(counts) + 1)
    )
    totals = np.bincount(classes, np.exp(within_class_log_probs))
    assert totals == pytest.approx(np.ones(network.N_CLASSES), rel=1e-5)


def test_top_hundred_words_get_singleton_classes():
    frequency_classes = FrequencyClasses.of(np.array([1000, 1]), np.array([100, 5000]))
    classes, within_class_log_probs = frequency_classes.classify(np.arange(100))
    assert classes.tolist() == list(range(100))
    assert not within_class_log_probs.any()


def test_untrained_model_matches_exact_unigram_likelihood_on_large_vocabulary(
    spark, tmp_path
):
    texts = [[f"w{n}x{k}" for k in range(1000)] * (1 + n % 5) for n in range(40)]
    docs = [document(n, " ".join(words)) for n, words in enumerate(texts)]

    untrained_scores = sorted(
        score_fluency(spark, write_tables(tmp_path, documents=docs), 0).collect()
    )

    counts = Counter(word for words in texts for word in words)
    total = counts.total()
    expected = [
        sum(math.log(counts[word] / total) for word in words) for words in texts
    ]
    assert [row.log_likelihood for row in untrained_scores] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("head_size", [0, 10])
def test_vocabulary_join_scores_match_in_memory_lookup(
    cluster_like, tmp_path, head_size
):
    docs = [
        document(n, " ".join(generate_markov_text(n))) for n in range(100)
    ] + EDGE_CASE_DOCUMENTS
    train_df = frame(cluster_like, tmp_path / "known", documents=docs)
    docs.append(document(100, "w1 unseen w2 w3 unheard"))
    eval_df = frame(cluster_like, tmp_path / "asked", documents=docs)
    in_memory_model = fit_masked_model(train_df)
    join_model = replace(
        in_memory_model, vocabulary=build_vocabulary(train_df, head_size)
    )

    expected, actual = (
        score_documents(eval_df, masked_model)
        .orderBy("doc_id", "log_likelihood")
        .collect()
        for masked_model in (in_memory_model, join_model)
    )

    assert len(join_model.vocabulary.head.tokens) == head_size
    assert len(actual) == len(docs)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_held_out_perplexity_is_below_shuffled_text_and_unidirectional_bound(score):
    held_out_texts = [generate_markov_text(f"held out {n}") for n in range(20)]
    texts = held_out_texts + [
        random.Random(0).sample(words, len(words)) for words in held_out_texts
    ]
    docs = [document(n, " ".join(words)) for n, words in enumerate(texts)]

    scores = sorted(score(docs))

    assert max(row.perplexity for row in scores[:20]) < 2
    assert min(row.perplexity for row in scores[20:]) > 30


def test_edge_case_documents_are_scored_independently_without_truncation(score):
    text = " ".join(generate_markov_text("twin", 70))
    docs = [document(1, text), *EDGE_CASE_DOCUMENTS, document(2, text)]

    scores = score(docs)

    token_counts = [len((doc["text"] or "").encode().split()) for doc in docs]
    assert sorted(row.n_tokens for row in scores) == sorted(token_counts)
    by_id = {row.doc_id: row for row in scores}
    assert by_id[9001][1:] == by_id[9003][1:] == (0, 0, None)
    assert by_id[1].log_likelihood == pytest.approx(by_id[2].log_likelihood, rel=1e-5)
    assert all(-math.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)


def test_trained_score_equals_sum_of_token_log_probabilities(model, score):
    words = generate_markov_text("one by one", 150)
    head = model.vocabulary.head
    rank_by_hash = dict(zip(head.tokens.view("<u8").tolist(), head.ranks.tolist()))
    ranks = np.array([rank_by_hash[xxh64_intdigest(word.encode())] for word in words])
    inputs = np.pad(ranks + 1, network.WINDOW_RADIUS)
    total = 0
    for i, (target_class, within_class_log_prob) in enumerate(
        zip(*model.classes.classify(ranks))
    ):
        window = inputs[None, i : i + 2 * network.WINDOW_RADIUS + 1]
        total += network.log_probabilities(
            model.parameters, window, np.array([[target_class]])
        ).item()
        total += within_class_log_prob
    assert score([document(1, " ".join(words))])[0].log_likelihood == pytest.approx(
        total, rel=1e-4
    )


def test_training_improves_likelihood_and_is_invariant_to_partitioning(
    spark, small_export
):
    docs_df = spark.read.parquet(f"{small_export}/documents.parquet")
    train_df = docs_df.where("doc_id % 10 > 0")
    held_out_df = docs_df.where("doc_id % 10 = 0")

    def held_out_likelihood(n_partitions: int, epochs: int) -> float:
        model = fit_masked_model(train_df.repartition(n_partitions), epochs)
        return (
            score_documents(held_out_df, model)
            .selectExpr("sum(log_likelihood)")
            .first()[0]
        )

    single_partition = held_out_likelihood(1, epochs=1)
    multi_partition = held_out_likelihood(211, epochs=1)
    assert multi_partition == pytest.approx(single_partition, rel=1e-5)
    assert single_partition > held_out_likelihood(1, epochs=0)
