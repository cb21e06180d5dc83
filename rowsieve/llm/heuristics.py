"""Cheap, overlapping and noisy labelling functions for detecting non-prose text. None depends on a word list."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsieve.llm.label_model import ABSTAIN, BAD, GOOD
from rowsieve.llm.words import (
    TokenizedBatch,
    from_utf8_bytes,
    split_words,
    to_utf8_bytes,
)

# Each labelling function thresholds a ratio between 0 and 1 using (good_max, bad_min, min_words). It votes GOOD at or
# below good_max and BAD at or above bad_min, and abstains in between or on texts with fewer than min_words words.
LABELLING_FUNCTIONS = {
    "symbols": (0.05, 0.25, 8),
    "non_letters": (0.09, 0.3, 8),
    "odd_words": (0.15, 0.35, 8),
    "capitals": (0.1, 0.4, 8),
    "punctuation_runs": (0.05, 0.25, 8),
    "long_words": (0.85, 0.95, 40),
    "stutter": (0.08, 0.3, 12),
    "repeated_pairs": (0.3, 0.55, 20),
    "few_distinct_words": (0.0, 0.4, 20),
    "one_word_dominates": (0.15, 0.35, 20),
}

_SHAPE_BY_CHAR_CLASS = {
    string.ascii_lowercase: "a",
    string.ascii_uppercase: "A",
    string.digits: "0",
}
_SHAPE_BY_CODE_POINT = {
    ord(char): ord(shape)
    for chars, shape in _SHAPE_BY_CHAR_CLASS.items()
    for char in chars
}
_SHAPE_BY_BYTE = bytes(
    _SHAPE_BY_CODE_POINT.get(byte, byte) if byte < 128 else ord("a")
    for byte in range(256)
)
# Prose is expected to have more than min(_VARIETY * sqrt(n_words), n_words / 2) distinct words.
_VARIETY = 3


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return a label matrix with one row per text and one column of votes per entry in ``LABELLING_FUNCTIONS``."""
    words = split_words(texts)
    metrics = _compute_metrics(words)
    votes = [
        np.select(
            [
                words.counts < min_words,
                metrics[name] <= good_max,
                metrics[name] >= bad_min,
            ],
            [ABSTAIN, GOOD, BAD],
        )
        for name, (good_max, bad_min, min_words) in LABELLING_FUNCTIONS.items()
    ]
    return np.stack(votes, axis=1).astype(np.int8)


def word_shapes(vocabulary: pa.Array) -> pa.DictionaryArray:
    """Map words to shapes (case, digits and punctuation), truncating runs to two: ``Hello!!!`` becomes ``Aaa!!``."""
    data, offsets = to_utf8_bytes(vocabulary)
    shape = np.frombuffer(data.tobytes().translate(_SHAPE_BY_BYTE), np.uint8)
    keep_mask = np.ones(len(shape) + 2, bool)
    keep_mask[2:-2] = (shape[2:] != shape[1:-1]) | (shape[2:] != shape[:-2])
    keep_mask[offsets] = keep_mask[offsets + 1] = True
    keep_indices = np.flatnonzero(keep_mask[:-2])
    return from_utf8_bytes(
        shape[keep_indices], np.searchsorted(keep_indices, offsets)
    ).dictionary_encode()


def count_consecutive_repeats(words: TokenizedBatch) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    is_repeat = np.zeros(len(words.codes) + 1, bool)
    is_repeat[1:-1] = words.codes[1:] == words.codes[:-1]
    is_repeat[words.bounds] = False
    return words.totals(is_repeat[:-1])


def repeated_pairs(words: TokenizedBatch) -> np.ndarray:
    """Count the duplicate word bigrams in each text, excluding first occurrences."""
    text_indices = words.owners
    vocab_size = max(1, len(words.vocabulary))
    bigrams = np.sort(
        (
            (text_indices[1:] * vocab_size + words.codes[:-1]) * vocab_size
            + words.codes[1:]
        )[text_indices[1:] == text_indices[:-1]]
    )
    return np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2,
        minlength=len(words.counts),
    )


def _compute_metrics(words: TokenizedBatch) -> dict[str, np.ndarray]:
    shapes = word_shapes(words.vocabulary)
    n_words = np.maximum(words.counts, 1)

    def matches_shape(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(shapes.dictionary, pattern).to_numpy(False)[
            shapes.indices.to_numpy()
        ]

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return words.totals(vocab_values[words.codes])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    letter_counts = pc.utf8_length(
        pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    ).to_numpy()
    vocab_size = max(1, len(words.vocabulary))
    text_word_keys, term_counts = np.unique(
        words.owners * vocab_size + words.codes, return_counts=True
    )
    max_term_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_term_counts, text_word_keys // vocab_size, term_counts)
    expected_distinct = np.minimum(_VARIETY * np.sqrt(n_words), n_words / 2)
    return {
        "symbols": sum_per_text(matches_shape(r"[#$%&*+<=>@\\^_|~{}]")) / n_words,
        "non_letters": 1
        - sum_per_text(letter_counts) / np.maximum(sum_per_text(word_lengths), 1),
        "odd_words": sum_per_text(
            ~matches_shape(
                r"""^["'(]?(A|A?a+|0+)([-'.,](A?a+|0+))*[.,;:!?]?["')]?[.,]?$"""
            )
        )
        / n_words,
        "capitals": sum_per_text(
            pc.utf8_is_upper(words.vocabulary).to_numpy(False) & (letter_counts > 1)
        )
        / n_words,
        "punctuation_runs": sum_per_text(matches_shape(r"""[^aA0"'().,]{2}"""))
        / n_words,
        "long_words": 1
        - sum_per_text((letter_counts > 0) & (letter_counts <= 3)) / n_words,
        "stutter": count_consecutive_repeats(words) / n_words,
        "repeated_pairs": repeated_pairs(words) / n_words,
        "few_distinct_words": 1
        - np.bincount(text_word_keys // vocab_size, minlength=len(n_words))
        / expected_distinct,
        "one_word_dominates": max_term_counts / n_words,
    }
