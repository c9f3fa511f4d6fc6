import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows
from waymark.llm import packing
from waymark.llm.bin_completion import best_fit_decreasing, lower_bound, plan_bins
from waymark.llm.jobs import TOKENIZER_NAME, pack_documents
from waymark.llm.tokens import CachingEncoder, tokenize


def tokenizer_file(name=TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def brute_force_min_bins(lengths, capacity):
    @cache
    def min_bins(n_placed, loads):
        if n_placed == len(lengths):
            return len(loads)
        length = lengths[n_placed]
        return min(
            min_bins(
                n_placed + 1,
                tuple(sorted((*loads[:i], load + length, *loads[i + 1 :]))),
            )
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        )

    return min_bins(0, ())


def assert_valid_bin_plan(plan, counts, capacity):
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            packed_counts[length] += count * n_bins
    assert packed_counts == counts


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"ab sT'1.é😀\n\t\x00\x1c\x85\xa0  　€ſÿя×",
        " ",
        " ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    encoder = CachingEncoder(tokenizer_file(name).read_text(encoding="utf-8"))

    batches = pa.array(texts)[:1000], pa.array(texts)[1000:], pa.array([""])
    encoded = [ids for batch in batches for ids in encoder.encode(batch).to_pylist()]

    actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
    assert actual == reference_token_ids([*texts, ""], name)


def test_small_problems_are_solved_optimally():
    rng, n_better_than_best_fit = random.Random(0), 0
    for _ in range(300):
        length_range = range(rng.choice([1, 5]), rng.choice([13, 31]))
        lengths = rng.choices(length_range, k=rng.randrange(11))
        counts = Counter(lengths)
        (plan, gap), greedy = plan_bins(counts, 30), best_fit_decreasing(counts, 30)
        assert (plan, gap) == (plan_bins(counts, 30, max_steps=None).bins, 0)
        for max_steps in range(4):
            early_stopped = plan_bins(counts, 30, max_steps)
            assert (
                early_stopped.bins.total() - early_stopped.gap
                <= plan.total()
                <= early_stopped.bins.total()
            )
        assert_valid_bin_plan(plan, counts, 30)
        assert_valid_bin_plan(greedy, counts, 30)
        assert (
            lower_bound(counts, 30) <= plan.total() == brute_force_min_bins(lengths, 30)
        )
        n_better_than_best_fit += plan.total() < greedy.total()
    assert n_better_than_best_fit > 2


def test_search_scales_to_billions_of_items():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert best_fit_decreasing(counts, 100).total() == 11 * 10**9
    assert plan_bins(counts, 100, max_steps=0).bins.total() == 11 * 10**9
    assert plan_bins(counts, 100, max_steps=10).bins.total() == 9 * 10**9


@pytest.mark.parametrize(
    ("exact", "n_sequences", "gap"), [(False, 11, 2), (True, 9, 0)]
)
def test_job_reports_optimality_gap_and_exact_mode_closes_it(
    spark, tmp_path, exact, n_sequences, gap
):
    lengths = [516, 264, 260, 248, 248] * 6
    docs = [document(n, " a" * (length - 1)) for n, length in enumerate(lengths)]
    packed_df = pack_documents(
        spark, write_tables(tmp_path, documents=docs), max_steps=0, exact=exact
    )
    sequences_df = packed_df.select("sequence_id", "optimality_gap").distinct()
    assert_same_rows(sequences_df, [(n, gap) for n in range(n_sequences)])


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path):
    docs = [
        document(n, generate_text(n, 3 * n)) for n in range(200)
    ] + EDGE_CASE_DOCUMENTS
    docs += [document(n, " a" * n) for n in (1022, 1023, 1024, 2047)]

    packed = pack_documents(spark, write_tables(tmp_path, documents=docs)).collect()

    expected = []
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        ids = np.array([*ids, 2], "<u4")
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert_same_rows([row[:5] for row in packed], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        len(sequence_lengths)
        <= lower_bound(Counter(row.length for row in packed), 1024) + 1
    )


def test_sequences_preserve_piece_order(spark, tmp_path):
    texts = {1: " a b c", 2: " d", 3: " e f g h i"}
    docs = frame(spark, tmp_path, documents=[document(*doc) for doc in texts.items()])
    pieces_df = packing.split_into_pieces(
        tokenize(docs, tokenizer_file(), end_id=7), capacity=6
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "0 AS rank", "0 AS row", "0 AS first", "-1 AS offset"
    )

    sequences = packing.build_sequences(
        packing.pack_pieces(conflicting_df, capacity=6)
    ).collect()

    ids = {
        n: [*token_ids, 7]
        for n, token_ids in zip(texts, reference_token_ids(texts.values()))
    }
    assert sorted(
        (row.doc_ids, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ) == [
        ([1, 2], ids[1] + ids[2]),
        ([3], ids[3]),
    ]


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_bins({11: 1}, 10)
