"""Tokenize documents into token ids, stored as little-endian unsigned 32-bit integers."""

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from waymark.llm.batches import map_texts, get_text_buffers
from waymark.llm.rows import sanitize_text

ID_BYTES = 4
MAX_CACHE_BYTES = 24 << 20

# UTF-8 lead bytes of all whitespace characters: ASCII, U+0085 and U+00A0, U+1680 to U+3000.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Byte-level vocabularies map printable bytes to Latin-1 characters and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# This byte never occurs in valid UTF-8, so no BPE merge crosses it.
_SEPARATOR = "\xff"
# An optional space, then Latin and Cyrillic letters that are stable across Unicode versions.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
_WORDS_PER_CALL = 32


def tokenize(docs_df: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and `ids`: the token ids of its full text, followed by `end_id`.

    `tokenizer_file` is a JSON file for the `tokenizers` library and is only read on the driver.
    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    A null or empty text yields only `end_id`. Null ids and duplicate rows are preserved, and other
    columns are ignored.
    """
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    encoded_df = map_texts(
        texts_df, lambda batch: [encoder.encode(batch)], "ids binary"
    )
    return encoded_df.withColumn(
        "ids", concat("ids", lit(end_id.to_bytes(ID_BYTES, "little")))
    )


class CachingEncoder:
    """A tokenizer that caches token ids per word, since most words in a corpus are repeats."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, identical to those from tokenizing the whole text."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = get_text_buffers(texts)
        word_offsets = _find_word_starts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), ids),
            b"",
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        for indices, encode in (
            (misses[is_plain], self._merge_each),
            (misses[~is_plain], self._encode_each),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._ids = pa.concat_arrays([self._ids, encode(words.take(indices))])
        return self._ids.take(cache_indices)

    def _merge_each(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges directly, in batches, to words that need no pre-tokenization."""
        separator = _SEPARATOR.encode("latin-1")
        sequences = [
            separator.join([*batch, b""])
            .decode("latin-1")
            .translate(_BYTE_TO_CODEPOINT)
            for batch in batched(
                np.array(words.cast(pa.large_binary())), _WORDS_PER_CALL
            )
        ]
        encodings = Tokenizer(self._tokenizer.model).encode_batch_fast(sequences)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        offsets = np.append(
            0, np.cumsum(~is_separator)[is_separator] * ID_BYTES
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.binary(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _supports_word_splitting(config: dict) -> bool:
    """Check for a byte-level BPE whose tokens never cross the `_find_word_starts` boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _SEPARATOR in token] == [_SEPARATOR]
    )


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a word's leading space, and between an ASCII letter and a
    following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
