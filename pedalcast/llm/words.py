"""Vectorized word tokenization and hashing for a batch of texts."""

import numpy as np
import pyarrow as pa

from pedalcast.llm import ragged

# Lookup tables that flag which byte values count as word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to 64-bit integers. Each seed gives a different bijection."""
    mixed = values.view(np.uint64) + np.uint64(
        (seed + 1) * int(GOLDEN_RATIO_64) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values, using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


class Words:
    """Byte offsets of the words in a batch of texts.

    ``data`` holds the texts, each followed by one space; ``text_bounds`` holds their offsets.
    Words are indexed across the batch: text ``i`` spans words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE):
        data, bounds = ragged.from_binaries(texts)
        # Pad with eight spaces so that every word can be read in 8-byte chunks.
        padded = np.insert(data, bounds[1:], ord(" ")).tobytes() + b" " * 8
        is_word_byte = np.frombuffer(padded.translate(word_byte_table), bool)
        self.data = np.frombuffer(padded, np.uint8)
        self.text_bounds = bounds + np.arange(len(bounds))
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        words_and_separators = ragged.to_binaries(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2)).view(
            pa.large_string()
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of position-aware hashes of its 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
                ^ mix64(n_remaining, seed)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        indices = np.repeat(long_indices, n_extra_chunks)
        offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes
