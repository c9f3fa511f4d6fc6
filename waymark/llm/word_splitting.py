r"""Vectorized byte-level pre-tokenization that finds word boundaries for a whole batch of texts.

Words are the matches of
`'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import sys
from functools import cached_property

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# English contraction suffixes. Each forms a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


class WordSplitter:
    """Finds word boundaries, caching the character class of each code point it encounters."""

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a byte-offset mask of word boundaries in UTF-8 texts delimited by `text_offsets`."""
        is_first_byte = np.append(data & 0xC0 != 0x80, True)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_split = np.zeros_like(is_text_boundary)
        is_split[is_first_byte] = _find_split_points(
            code_points, self._classes(code_points), is_text_boundary[is_first_byte]
        )
        return is_split

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known.take(code_points)
        cache_misses = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.unique(code_points[cache_misses]):
            self._known[code_point] = _classify_character(chr(code_point))
        classes[cache_misses] = self._known[code_points[cache_misses]]
        return classes

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, _SPACE)


def _find_split_points(
    code_points: np.ndarray, classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    is_class_change = (classes[:-1] != classes[1:]) & ~is_text_boundary[1:-1]
    # Split off the last whitespace character before a word; only a plain space attaches to the word.
    is_last_space = is_class_change & (classes[:-1] == _SPACE)
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
    is_split[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == letter]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    return is_split
