"""Prefix-free parsing of texts into overlapping word chunks, and phrase lookup within chunks.

A window of words is a trigger if its hash is divisible by the modulus. A chunk runs from one
trigger through the next, so the same passage yields the same chunks regardless of its position. A
chunk owns all its words except those of its trailing trigger. A phrase at most one word longer than
the window is fully contained in the chunk that owns its first word. See Boucher et al.,
"Prefix-free parsing for building big BWTs" (2019).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from waymark.llm.batches import concat_ranges, get_text_buffers

# Phrases never span these punctuation marks or a line break.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SPACE, BREAK = b" ."

_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + PHRASE_DELIMITERS, b" " + b"." * len(PHRASE_DELIMITERS)
).lower()
# An odd multiplier with evenly mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts with one separator after each word: `SPACE`, or `BREAK` at a phrase boundary."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Split texts on spaces, tabs and `PHRASE_DELIMITERS`, lowercasing ASCII letters."""
        raw, bounds = get_text_buffers(texts)
        terminated = np.insert(raw, bounds[1:], BREAK).tobytes()
        data = np.frombuffer(terminated.translate(_NORMALIZATION_TABLE), np.uint8)
        is_separator = (data == SPACE) | (data == BREAK)
        is_redundant = is_separator & np.roll(is_separator, 1)
        redundant_indices = np.flatnonzero(is_redundant)
        collapsed = data[~is_redundant]
        # A run of separators collapses to BREAK if any byte in the run is a BREAK.
        break_indices = (redundant_indices - np.arange(len(redundant_indices)) - 1)[
            data[redundant_indices] == BREAK
        ]
        collapsed[break_indices[break_indices >= 0]] = BREAK
        bounds = bounds + np.arange(len(bounds))
        return cls(collapsed, bounds - np.searchsorted(redundant_indices, bounds))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The byte offset of each word, followed by the length of the data."""
        return np.append(
            0, np.flatnonzero((self.data == SPACE) | (self.data == BREAK)) + 1
        )

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.offsets, self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.firsts))

    def hashes(self, n_words: int) -> np.ndarray:
        """Hash the window of `n_words` starting at each word; invalid if it overruns its text.

        The hash only picks chunk boundaries and prefilters phrases, so it is enough to cover each
        word's length and its first and last eight bytes.
        """
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head, tail = (
            uint64_view[offset] << unused_bits
            for offset in (starts, starts + np.maximum(lengths - 8, 0))
        )
        hashes = word_hashes = _mix_hash(
            _mix_hash(_mix_hash(head) + lengths.astype(np.uint64)) ^ tail
        )
        for step in range(1, n_words):
            hashes = _mix_hash(hashes * _HASH_MULTIPLIER + np.roll(word_hashes, -step))
        return hashes

    def spans(
        self, word_starts: np.ndarray, word_stops: np.ndarray, with_gap: bool
    ) -> pa.Array:
        """Return each word range [start, stop) as a string, with its last separator if `with_gap`."""
        byte_starts = self.offsets[word_starts]
        lengths = self.offsets[word_stops] - byte_starts - (not with_gap)
        buffers = (
            np.append(0, np.cumsum(lengths)),
            self.data[concat_ranges(byte_starts, lengths)],
        )
        spans = pa.LargeStringArray.from_buffers(
            len(byte_starts), *map(pa.py_buffer, buffers)
        )
        return spans.cast(pa.string())


def parse_chunks(
    words: Words, window: int, modulus: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into chunks and return each chunk's text index, content and owned word count."""
    text_ends = words.firsts[1:][words.owners]
    positions = np.arange(len(text_ends))
    is_trigger = (words.hashes(window) % np.uint64(modulus) == 0) & (
        positions + window <= text_ends
    )
    starts = np.flatnonzero(is_trigger | (positions == words.firsts[words.owners]))
    n_owned = np.diff(starts, append=len(positions))
    stops = np.minimum(starts + n_owned + window, text_ends[starts])
    return words.owners[starts], words.spans(starts, stops, with_gap=True), n_owned


def owned_phrase_starts(chunks: Words, n_owned: np.ndarray, n_words: int) -> np.ndarray:
    """Return the first word index of each phrase of `n_words` owned by the chunks."""
    starts = concat_ranges(chunks.firsts[:-1], n_owned)
    continues_phrase = chunks.data[chunks.offsets[1:] - 1] == SPACE
    for step in range(n_words - 1):
        starts = starts[continues_phrase[starts + step]]
    return starts


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
