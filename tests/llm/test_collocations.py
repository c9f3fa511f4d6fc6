"""Test collocation mining against a brute-force count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    run_reference_sql,
    document,
    frame,
    generate_text,
)
from tests.support import assert_same_rows
from waymark.llm import collocations, jobs
from waymark.llm.batches import get_text_buffers
from waymark.llm.prefix_free_parse import Words, owned_phrase_starts, parse_chunks


def count_phrases(text: str | None, max_words: int) -> Counter:
    counts = Counter()
    for segment in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
        words = re.findall("[^ \t]+", segment)
        for n_words in range(1, max_words + 1):
            counts.update(zip(*(words[i:] for i in range(n_words))))
    return counts


def reference_collocations(
    rows: list[dict], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for row in rows:
        counts_by_lang[row["lang"] or "und"].update(
            count_phrases(row["text"], max_words)
        )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        nested = {
            inner
            for outer in candidates
            for inner in count_phrases(" ".join(outer), len(outer) - 1)
            if 2 * counts[outer] >= counts[inner]
        }
        scored = []
        for phrase in candidates - nested:
            freq, splits = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [10**6 * freq * freq // (left * right) for left, right in splits]
            scored.append(
                (
                    " ".join(phrase),
                    freq,
                    *splits[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )
    return result


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("aBé\x00    \t.,\n", max_size=60)),
    st.integers(1, 3),
    st.integers(1, 5),
)
def test_chunks_cover_every_phrase_exactly_once(texts, window, modulus):
    _, chunk_texts, n_owned = parse_chunks(
        Words.of_texts(pa.array(texts, pa.string())), window, modulus
    )
    chunks = Words(*get_text_buffers(chunk_texts))
    counts = Counter()
    for n_words in range(1, window + 2):
        starts = owned_phrase_starts(chunks, n_owned, n_words)
        phrases = chunks.spans(starts, starts + n_words, with_gap=False).to_pylist()
        counts.update(tuple(phrase.split(" ")) for phrase in phrases)
    assert counts == sum((count_phrases(text, window + 1) for text in texts), Counter())


def test_deduplicates_shared_passage_at_any_offset(spark, tmp_path):
    passage = generate_text("shared", 3000)
    rows = [
        document(n, f"{generate_text(n, n + 1)} {passage} {generate_text(-n, 5)}")
        for n in range(20)
    ]
    dictionary_df = collocations.chunk_dictionary(
        frame(spark, tmp_path, documents=rows), 2, 24
    )
    n_stored, n_parsed = dictionary_df.selectExpr(
        "sum(n_owned)", "sum(n_owned * frequency)"
    ).first()
    assert n_parsed == sum(len(row["text"].split()) for row in rows)
    assert n_stored < n_parsed / 10


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (4, 2, 40)])
def test_edge_case_documents_match_reference(
    cluster_like, tmp_path, max_words, min_count, top
):
    rng = random.Random(0)
    phrases = [
        "New York City",
        "new\tYORK",
        "ha ha ha ha",
        "É 😀",
        "É ￿",
        "x; y",
        "of",
        "of,",
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        document(
            n, " ".join(rng.choices(phrases, k=40)), rng.choice(["de", "und", None])
        )
        for n in range(30)
    ]
    docs = frame(cluster_like, tmp_path, documents=rows)
    result_df = collocations.mine_collocations(
        docs, max_words, min_count, top=top, words_per_chunk=5
    )
    assert_same_rows(result_df, reference_collocations(rows, max_words, min_count, top))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq = 10**15
    chunks = [("en", "a b.", 2, freq), ("en", "a.", 1, 1)]
    schema = "lang string, chunk string, n_owned long, frequency long"
    monkeypatch.setattr(collocations, "chunk_dictionary", lambda docs, *_: docs)
    result_df = collocations.mine_collocations(spark.createDataFrame(chunks, schema))
    assert_same_rows(
        result_df, [("en", 1, "a b", freq, freq + 1, freq, 2 * freq + 1, 999_999)]
    )


def test_job_matches_reference_sql(spark, medium_export):
    expected = run_reference_sql(medium_export, "documents", "mine_collocations")
    assert expected.num_rows > 1000
    assert_same_rows(jobs.mine_collocations(spark, medium_export), expected)
