"""Test the BPE codec against the `tokenizers` package."""

import hashlib
import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, write_tables
from tests.support import assert_same_rows
from waymark.llm import jobs
from waymark.llm.byte_pairs import Codec, decode_documents, encode_documents
from waymark.llm.rank_arrays import SHORT_WORD_BYTES

FRAGMENTS = [
    *"'''   \n\t\x1c\x85 　stmdrevlS1½é語😀!\x00",
    "<|endoftext|>",
    "<|end",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def assert_matches_tokenizer(codec, tokenizer, texts: list[str]) -> None:
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert codec.decode(ids).to_pylist() == texts


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_encode_matches_tokenizer_on_arbitrary_texts(codec, tokenizer, texts):
    assert_matches_tokenizer(codec, tokenizer, texts)


def test_tokens_do_not_span_text_boundaries(codec, tokenizer):
    texts = [
        "it'",
        "s ",
        "a  ",
        "",
        "b<|endof",
        "text|>",
        "we'l",
        "l",
        "'re's 'd\n'm''t",
    ]
    assert_matches_tokenizer(codec, tokenizer, texts)


def test_pretokenization_matches_tokenizer_across_unicode(codec, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_matches_tokenizer(
        codec, tokenizer, [f"{chr(cp)}'s 1{chr(cp)}0" for cp in code_points]
    )


def test_merges_match_tokenizer_for_short_and_long_words(codec, tokenizer):
    rng = random.Random(0)
    lengths = [*range(SHORT_WORD_BYTES - 3, SHORT_WORD_BYTES + 4), 1000, 30_001]
    alphabets = ["a", "ab", "etaoin", "-=", "0123", " ", "é語"]
    words = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    assert_matches_tokenizer(codec, tokenizer, words)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300))))
def test_decode_matches_tokenizer_on_arbitrary_ids(codec, tokenizer, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_added_tokens(tokenizer_file, match_special):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_tokens(["<tool>", "<tool>call"])
    tokenizer.encode_special_tokens = not match_special
    codec = Codec(json.loads(tokenizer.to_str()), match_special)
    assert_matches_tokenizer(
        codec, tokenizer, ["a  <tool>caller<tool> <|endoftext|>'s"]
    )


def test_rejects_unsupported_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="plain BPE model, no normalizer"):
        Codec.from_file(Path(tokenizer_file).with_name("word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark, codec, tmp_path):
    encoded_df = encode_documents(
        frame(spark, tmp_path, documents=EDGE_CASE_DOCUMENTS), codec
    )
    expected = [(row["doc_id"], row["text"] or "") for row in EDGE_CASE_DOCUMENTS]
    assert_same_rows(decode_documents(encoded_df, codec), expected)


def test_decode_skips_null_and_unknown_ids(spark, codec):
    rows = [(1, None, "x"), (2, [], "x"), (None, [64, None, -1, 2**40, 65, 127], "x")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<long>, text string"
    )
    assert_same_rows(
        decode_documents(encoded_df, codec), [(1, ""), (2, ""), (None, "ab�")]
    )
    assert decode_documents(encoded_df.where("doc_id > 5"), codec).isEmpty()


def test_job_hashes_every_document_without_shuffle(
    spark, tokenizer, small_export, tmp_path, plan_of
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        pq.read_table(f"{small_export}/documents.parquet").to_pylist()
        + EDGE_CASE_DOCUMENTS
    )
    expected = []
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text),
            )
        )
    result_df = jobs.encode_and_decode(spark, write_tables(tmp_path, documents=rows))
    assert "Exchange" not in plan_of(result_df)
    assert_same_rows(result_df, expected)
