"""Vectorised word, character and line statistics for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymark.llm.batches import split_words, get_text_buffers

SYMBOLS = "#*$%&|<>"
_BYTE_CLASSES = {
    # Exclude UTF-8 continuation bytes so each code point other than ASCII whitespace counts once.
    "word_chars": set(range(256))
    - set(string.whitespace.encode())
    - set(range(0x80, 0xC0)),
    "n_symbols": set(SYMBOLS.encode()),
    "n_punctuation": set(string.punctuation.encode()) - set(SYMBOLS.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
STATISTICS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """Compute each of `STATISTICS` for every text.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words that are part of a trigram
    occurring more than once in the text.
    """
    words, word_text_indices = split_words(texts)
    line_text_indices, distinct_line_text_indices = _line_text_indices(texts)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    return [
        count_per_text(word_text_indices),
        *_count_bytes(texts),
        count_per_text(line_text_indices),
        count_per_text(line_text_indices) - count_per_text(distinct_line_text_indices),
        count_per_text(
            word_text_indices[_repeated_trigram_mask(words, word_text_indices)]
        ),
    ]


def _count_bytes(texts: pa.Array) -> np.ndarray:
    data, offsets = get_text_buffers(texts)
    class_masks = np.array(
        [
            np.isin(range(256), list(byte_class))
            for byte_class in _BYTE_CLASSES.values()
        ],
        int,
    )
    histograms = (
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    )
    return np.stack([class_masks @ histogram for histogram in histograms], axis=1)


def _line_text_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each non-blank line, before and after deduplicating per text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    return text_indices, np.unique(
        text_indices * len(lines) + _factorize(lines)[has_word]
    ) // len(lines)


def _repeated_trigram_mask(
    words: pa.DictionaryArray, text_indices: np.ndarray
) -> np.ndarray:
    ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    bigrams = _factorize(
        pa.array((text_indices[:-2] * vocab_size + ids[:-2]) * vocab_size + ids[1:-1])
    )
    trigrams = _factorize(pa.array(bigrams * vocab_size + ids[2:]))
    within_text = text_indices[:-2] == text_indices[2:]
    occurrences = np.bincount(trigrams[within_text], minlength=len(trigrams))
    starts = np.flatnonzero(within_text & (occurrences[trigrams] > 1))
    mask = np.zeros(len(ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
