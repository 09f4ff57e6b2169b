"""Heuristic labelling functions and hashed features for text quality classification.

The heuristics need no vocabulary but assume whitespace-separated words. Each is noisy on its own,
and several detect the same defect.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pedalcast.llm import ragged
from pedalcast.llm.words import GOLDEN_RATIO_64, Words, mix64

GOOD, ABSTAIN, JUNK = 1, 0, -1
# Ratios are unreliable below this word count, so all labelling functions abstain.
MIN_WORDS = 12

_LOWER, _UPPER, _DIGIT, _STOP, _SHOUT, _MARK, _SYMBOL = range(7)
# Bytes in each character class except _SYMBOL. Non-ASCII characters are treated as lowercase.
_CHAR_CLASS_MEMBERS = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".?",
    b"!",
    b",;:'\"()-",
)
_CHAR_CLASS_BY_BYTE = {
    byte: char_class
    for char_class, members in enumerate(_CHAR_CLASS_MEMBERS)
    for byte in members
}
_CHAR_CLASS_TABLE = np.array(
    [_CHAR_CLASS_BY_BYTE.get(byte, _SYMBOL) for byte in range(256)], np.uint8
)


class WordFeatures:
    """Vocabulary-independent features for each word in a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.counts = words.counts
        self.owners = ragged.owners(words.counts)
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        offsets = (
            words.starts,
            words.starts + (self.lengths - 1) // 2,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
        self.first, self.middle, self.penultimate, self.last = _CHAR_CLASS_TABLE[
            words.data[np.array(offsets)]
        ]
        self._openers = words.bounds[:-1][words.counts > 0]

    def share(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value, or 0 for the first word of a text."""
        shifted = np.roll(values, 1)
        shifted[self._openers] = 0
        return shifted

    def stutters(self) -> np.ndarray:
        """Flag words that equal the preceding word."""
        return self.hashes == self.previous(self.hashes)

    def repeats(self, ngram_size: int) -> np.ndarray:
        """Flag words that end an n-gram already seen in the same text."""
        ngram_hashes = self.hashes
        for _ in range(ngram_size - 1):
            ngram_hashes = self.hashes + self.previous(ngram_hashes) * GOLDEN_RATIO_64
        ids = ragged.factorize(ngram_hashes + mix64(self.owners))
        return np.diff(np.maximum.accumulate(ids), prepend=-1) == 0


class LabellingFunction(NamedTuple):
    """A rule that votes on the mean of ``measure``, abstaining between thresholds ``good`` and ``junk``."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good: float
    junk: float


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda w: (w.first == _SYMBOL) | (w.last == _SYMBOL), 0.05, 0.25
    ),
    LabellingFunction(
        "plain_words", lambda w: (w.middle == _LOWER) & (w.last == _LOWER), 0.55, 0.45
    ),
    LabellingFunction(
        "piled_marks",
        lambda w: (w.penultimate >= _STOP) & (w.last >= _STOP),
        0.05,
        0.25,
    ),
    LabellingFunction(
        "non_words", lambda w: (w.first >= _DIGIT) & (w.middle >= _DIGIT), 0.1, 0.3
    ),
    LabellingFunction("numbers", lambda w: w.middle == _DIGIT, 0.1, 0.3),
    LabellingFunction(
        "capitals", lambda w: (w.middle == _UPPER) & (w.lengths > 2), 0.1, 0.35
    ),
    LabellingFunction("exclamations", lambda w: w.last == _SHOUT, 0.03, 0.25),
    LabellingFunction(
        "sentences",
        lambda w: (w.last == _STOP) & (w.penultimate == _LOWER),
        0.03,
        0.005,
    ),
    LabellingFunction(
        "function_words", lambda w: (w.lengths <= 3) & (w.last == _LOWER), 0.15, 0.04
    ),
    LabellingFunction("word_length", lambda w: w.lengths, 8, 14),
    LabellingFunction("stutter", lambda w: w.stutters(), 0.06, 0.25),
    LabellingFunction("repeated_words", lambda w: w.repeats(1), 0.65, 0.8),
    LabellingFunction("repeated_phrases", lambda w: w.repeats(3), 0.3, 0.65),
)


def votes(features: WordFeatures) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    label_matrix = np.zeros((len(features.counts), len(LABELLING_FUNCTIONS)), np.int8)
    for column, labelling_fn in zip(label_matrix.T, LABELLING_FUNCTIONS):
        mean = features.share(labelling_fn.measure(features))
        scaled_score = (mean - labelling_fn.junk) / (
            labelling_fn.good - labelling_fn.junk
        )
        column[:] = np.select(
            [scaled_score >= 1, scaled_score <= 0], [GOOD, JUNK], ABSTAIN
        )
    label_matrix[features.counts < MIN_WORDS] = ABSTAIN
    return label_matrix


def hash_features(
    features: WordFeatures, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as text index, bucket and value arrays, sorted by text and bucket.

    Words, word shapes, shape bigrams and repetition flags are hashed into buckets. Each value is
    the square root of a frequency, smoothed towards 0 for short texts.
    """
    shapes = np.minimum(features.lengths // 4, 3).astype(np.uint64)
    for char_classes in (
        features.first,
        features.middle,
        features.penultimate,
        features.last,
    ):
        shapes = shapes << 3 | char_classes
    repetition_flags = features.stutters().astype(np.uint64) << 1 | features.repeats(3)
    feature_groups = (
        features.hashes,
        shapes,
        features.previous(shapes) << 16 | shapes,
        repetition_flags,
    )
    buckets = np.array(
        [mix64(values, seed) % n_buckets for seed, values in enumerate(feature_groups)]
    )
    sorted_keys = np.sort(
        features.owners * n_buckets + buckets.view(np.int64), axis=None
    )
    run_starts = ragged.find_run_starts(sorted_keys)
    text_indices, buckets = np.divmod(sorted_keys[run_starts], n_buckets)
    frequencies = np.diff(run_starts, append=len(sorted_keys)) / (
        features.counts[text_indices] + MIN_WORDS
    )
    return text_indices, buckets, np.sqrt(frequencies)
