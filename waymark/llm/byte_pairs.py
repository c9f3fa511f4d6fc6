"""Byte-level BPE encoding and decoding.

Output matches the `tokenizers` package for the same tokenizer file. No shuffle is needed: each task
processes a few megabytes of text per batch, applies the merges once per distinct word
(`rank_arrays`), and concatenates the words' token ids.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from waymark.llm.batches import map_texts, concat_ranges, get_text_buffers
from waymark.llm.rank_arrays import NO_TOKEN, Merges
from waymark.llm.rows import sanitize_text
from waymark.llm.word_splitting import WordSplitter

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CHAR_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))

# Unsupported tokenizer options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Codec:
    """A byte-level BPE tokenizer. It is serialized with each task, so executors need no local copy.

    Special token strings in the text are encoded as those tokens unless `match_special` is False.
    """

    def __init__(self, config: dict, match_special: bool = True):
        _validate_byte_level_tokenizer(config)
        vocabulary = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        pieces = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        byte_ids = {
            piece[0]: token_id for token_id, piece in pieces.items() if len(piece) == 1
        }
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        merge_rules = config["model"]["merges"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule for rule in merge_rules
        )
        merged_ids = {
            (vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs
        }
        self._merges = Merges([byte_ids[byte] for byte in range(256)], merged_ids)

        pieces |= {token["id"]: token["content"].encode() for token in added_tokens}
        self._pieces = pa.array(
            [pieces.get(i, b"") for i in range(max(pieces) + 2)], pa.binary()
        )
        matchable = (
            token for token in added_tokens if match_special or not token["special"]
        )
        self._added = {token["content"].encode(): token["id"] for token in matchable}
        self._splitter = WordSplitter()

    @classmethod
    def from_file(cls, path: str, match_special: bool = True) -> "Codec":
        """Load a codec from a `tokenizers` JSON file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")), match_special)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = get_text_buffers(texts)
        starts, ends, added_ids = self._find_added(data, offsets)
        is_boundary = self._splitter.cuts(data, np.concatenate([offsets, starts, ends]))
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        added_lists = pa.ListArray.from_arrays(
            np.arange(len(starts) + 1), added_ids.astype(np.int32)
        )
        lookup = pa.concat_arrays([self._encode_words(words.dictionary), added_lists])
        indices = np.array(words.indices)
        indices[np.searchsorted(boundaries, starts)] = len(
            words.dictionary
        ) + np.arange(len(starts))
        ids = lookup.take(indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        empty_id = len(self._pieces) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        pieces = self._pieces.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, ends), pieces), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        tokens = self._merges.apply(data, offsets)
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), tokens[starts]
        )

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of added tokens, using leftmost-longest matching."""
        matches = []
        if self._added:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._added, key=len)[::-1]))
            )
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for match in pattern.finditer(data.data, start, end):
                    matches.append((*match.span(), self._added[bytes(match[0])]))
        return np.array(matches, np.int64).reshape(-1, 3).T


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, without truncating long texts or words.

    Null or empty text yields an empty list, and invalid UTF-8 is treated as replacement characters.
    Equally ranked pairs merge leftmost first. Null document ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_texts(texts, lambda batch: [codec.encode(batch)], "ids array<int>")


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`, including special tokens.

    Null and unknown token ids are skipped, and a null or empty list yields an empty string. Invalid
    UTF-8, such as from a truncated list, becomes replacement characters. Rows are handled as in
    `encode_documents`.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.select("doc_id", decode("ids").alias("text"))


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode as in `encode_documents` and add the decoded `text`, in one Python worker per task."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_texts(texts, encode_and_decode, "ids array<int>, text string")


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS)),
        "no normalizer": not config["normalizer"],
        "the byte-level splitter without a prefix space": pre_tokenizer.get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"],
        "the byte-level decoder": (config["decoder"] or {}).get("type") == "ByteLevel",
        "added tokens that match as they are": not any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")
