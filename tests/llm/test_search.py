import numpy as np
import pytest

from tests.llm.corpus import run_reference_sql, frame, write_tables
from tests.support import assert_same_rows
from waymark.llm import search
from waymark.llm.bit_slices import SlicedBlock
from waymark.llm.jobs import search_embeddings


def vectors(*pairs):
    return [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in pairs]


@pytest.mark.parametrize("n_rows", [1, 3, 64, 65, 300])
@pytest.mark.parametrize(
    ("size", "spread"), [(0, 1), (1, 1), (7, 2), (64, 150), (3, 10**9)]
)
def test_bit_sliced_top_k_matches_dense_dot_products(n_rows, size, spread):
    rng = np.random.default_rng(n_rows)
    ids = rng.permutation(n_rows)
    rows, weights = (rng.integers(-spread, spread + 1, (n, size)) for n in (n_rows, 9))
    mask = rng.random((9, n_rows)) < 0.9

    actual = SlicedBlock.of(ids, rows).top_k(weights, mask, 5)

    expected = [
        (query, vec_id, -neg_score)
        for query, scores in enumerate(weights @ rows.T)
        for neg_score, vec_id in sorted(
            p for p in zip(-scores, ids) if mask[query, p[1]]
        )[:5]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_job_matches_reference_sql(spark, small_export):
    expected = run_reference_sql(small_export, "embeddings", "search_embeddings")
    assert_same_rows(search_embeddings(spark, small_export), expected)


def test_handles_ties_and_edge_case_vectors_across_blocks_and_batches(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = vectors(
        *enumerate((rng.integers(-2, 3, (400, 3)) / 256).tolist(), start=-100)
    )
    rows += vectors(
        (500, None), (550, [None, 1]), (600, [np.nan]), (601, [np.inf]), (650, [])
    )
    rows += vectors((700, [-1e-9]), (750, [1e6, 0, 0, 0, 1e6]))
    source = write_tables(tmp_path, embeddings=rows)
    quantised = search.quantise(spark.read.parquet(f"{source}/embeddings.parquet"))

    index = search.build_index(quantised, block_rows=70)
    actual = search.top_k(index, quantised.where("vec_id % 50 = 0"), 5, batch_queries=4)

    assert_same_rows(
        actual, run_reference_sql(source, "embeddings", "search_embeddings")
    )


def test_large_index_is_not_replicated_across_query_batches(spark, tmp_path, capsys):
    n_rows = 20 * spark.sparkContext.defaultParallelism
    rows = np.random.default_rng(2).integers(-3, 4, (n_rows, 4))
    embeddings_df = frame(
        spark, tmp_path, embeddings=vectors(*enumerate((rows / 256).tolist()))
    )
    quantised = search.quantise(embeddings_df)

    actual = search.top_k(
        search.build_index(quantised, 20), quantised, 3, batch_queries=16
    )

    expected = []
    for query, scores in enumerate((rows @ rows.T).tolist()):
        ranked_ids = sorted(set(range(n_rows)) - {query}, key=lambda i: (-scores[i], i))
        expected += [
            (query, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:3], 1)
        ]
    assert_same_rows(actual, expected)
    actual.explain("extended")
    assert "explode(sequence(0, 0," in capsys.readouterr().out


def test_deduplicates_vectors_and_drops_invalid_rows(spark, tmp_path):
    rows = vectors(
        (0, [1]), (0, [1]), (1, [0.5]), (1, [0.5]), (None, [1]), (2, [np.inf])
    )
    actual = search_embeddings(spark, write_tables(tmp_path, embeddings=rows))
    assert actual.collect() == [(0, 1, 1, 256 * 128)]


def test_large_norm_vector_can_rank_first(spark, tmp_path):
    rows = vectors(
        (0, [1, 1]), (1, [0.5, 0]), (2, [2e7, 0]), (3, [2.0**53, -(2.0**53)])
    )
    actual = search_embeddings(spark, write_tables(tmp_path, embeddings=rows))
    assert_same_rows(
        actual, [(0, 1, 2, 20_000_000 << 16), (0, 2, 1, 1 << 15), (0, 3, 3, 0)]
    )


@pytest.mark.parametrize(
    ("component", "error"), [(1e15, "OverflowError"), (1e30, "fit 64 bits")]
)
def test_raises_on_integer_overflow(spark, tmp_path, component, error):
    source = write_tables(tmp_path, embeddings=vectors((0, [1]), (1, [component])))
    with pytest.raises(Exception, match=error):
        search_embeddings(spark, source).collect()


def test_empty_query_set_returns_no_rows(spark, tmp_path):
    quantised = search.quantise(frame(spark, tmp_path, embeddings=vectors((1, [1]))))
    assert search.top_k(search.build_index(quantised), quantised.limit(0), 5).isEmpty()
