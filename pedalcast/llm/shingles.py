"""Word shingles, bottom-k sketches, and estimated and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalcast.llm import ragged
from pedalcast.llm.words import GOLDEN_RATIO_64, Words, mix64

# Pads the sketch of a set with fewer than k values. Hashes are 62-bit, so none can collide with it.
_UNUSED_SENTINEL = np.iinfo(np.int64).max
# Maximum number of sketch values compared at once.
_VALUES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    A pair is pruned only if its estimate is more than ``tolerance`` standard errors below
    ``percent``. With the defaults, the false negative rate at the threshold is 2 in 10^8.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    tolerance: float = 6.0

    def least_shared(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return how many values of the union's sketch a set must share with a near-duplicate."""
        jaccard = self.percent / 100
        union_sizes = np.maximum([n_shingles, n_shingles * 100 // self.percent], 1)
        n_sampled = np.minimum(union_sizes, self.sketch_size)
        std_dev = np.sqrt(
            n_sampled * jaccard * (1 - jaccard) * (1 - n_sampled / union_sizes)
        )
        min_shared = np.ceil(
            n_sampled * self.percent / 100 - self.tolerance * std_dev
        ).min(axis=0)
        return np.maximum(min_shared, 1).astype(np.int32)


class ShingleSets:
    """The shingle sets of a batch of ASCII-lowercased texts.

    A text with fewer words than a shingle has one shingle; a text without words has none.
    """

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        self._texts = pc.ascii_lower(texts)
        self._similarity = config
        words = Words(self._texts)
        word_indices, counts = _shingle_word_indices(words, config.shingle_words)
        word_hashes = np.append(words.hashes(), GOLDEN_RATIO_64)
        hashes = np.zeros(counts.sum(), np.uint64)
        for indices in word_indices:
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes[indices]
        hashes = (mix64(hashes) >> 2).view(np.int64)
        values, self.sizes = _sort_and_deduplicate(hashes, counts)

        self.n_retained = np.minimum(self.sizes, config.sketch_size)
        self.retained = values[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(self.sizes)[:-1], self.n_retained
            )
        ]
        self.least_shared = config.least_shared(self.sizes)

    def overlaps(self) -> np.ndarray:
        """Return a pairwise mask of sets whose sketches share enough values to be candidates."""
        set_indices = ragged.owners(self.n_retained)
        n_shared = ragged.count_shared_values(
            self.retained, set_indices, len(self.sizes)
        )
        return n_shared >= np.maximum.outer(self.least_shared, self.least_shared)

    def near_copies(self, pairs: np.ndarray) -> np.ndarray:
        """Filter set index pairs by size ratio, then estimated, then exact Jaccard similarity."""
        sizes = self.sizes[pairs]
        pairs = pairs[
            100 * sizes.min(axis=1) >= self._similarity.percent * sizes.max(axis=1)
        ]
        pairs = pairs[
            self._shared_in_union_sketch(pairs) >= self.least_shared[pairs].max(axis=1)
        ]
        intersection, union = self._exact_overlap(pairs)
        return pairs[100 * intersection >= self._similarity.percent * union]

    def _shared_in_union_sketch(self, pairs: np.ndarray) -> np.ndarray:
        """Count shared values in each union's bottom-k sketch (k times the Jaccard estimate)."""
        k = self._similarity.sketch_size
        sketches = np.full((len(self.sizes), k), _UNUSED_SENTINEL)
        sketches[np.arange(k) < self.n_retained[:, None]] = self.retained
        n_shared = np.zeros(len(pairs), np.int64)
        for chunk in ragged.slice_by_weight(
            np.full(len(pairs), 2 * k), _VALUES_PER_CHUNK
        ):
            merged = np.sort(sketches[pairs[chunk]].reshape(-1, 2 * k))
            in_both = (merged[:, 1:] == merged[:, :-1]) & (
                merged[:, 1:] != _UNUSED_SENTINEL
            )
            n_shared[chunk] = (in_both & (np.cumsum(~in_both, axis=1) < k)).sum(axis=1)
        return n_shared

    def _exact_overlap(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact intersection and union sizes from the words rather than their hashes."""
        text_indices, pairs = np.unique(pairs, return_inverse=True)
        pairs = pairs.reshape(-1, 2)
        words = Words(self._texts.take(text_indices))
        word_indices, counts = _shingle_word_indices(
            words, self._similarity.shingle_words
        )
        word_ids = np.append(ragged.factorize(words.strings()) + 1, 0)
        shingle_ids = np.zeros(counts.sum(), np.int64)
        for indices in word_indices:
            shingle_ids = ragged.factorize(shingle_ids << 32 | word_ids[indices])
        members, sizes = _sort_and_deduplicate(shingle_ids, counts)

        offsets = ragged.lengths_to_offsets(sizes)
        is_member = np.zeros(len(shingle_ids), bool)
        intersection = np.zeros(len(pairs), np.int64)
        order = np.argsort(pairs[:, 0])
        for group in np.split(order, ragged.find_run_starts(pairs[order, 0]))[1:]:
            left, rights = pairs[group[0], 0], pairs[group, 1]
            left_members = members[offsets[left] : offsets[left + 1]]
            is_member[left_members] = True
            hits = is_member[
                members[ragged.concat_ranges(offsets[rights], sizes[rights])]
            ]
            intersection[group] = np.add.reduceat(
                hits, ragged.lengths_to_offsets(sizes[rights])[:-1]
            )
            is_member[left_members] = False
        return intersection, sizes[pairs].sum(axis=1) - intersection


def _shingle_word_indices(
    words: Words, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word indices per shingle position (-1 past a text's end) and shingles per text."""
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = ragged.concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    return [
        np.where(starts + i < text_ends, starts + i, -1) for i in range(width)
    ], counts


def _sort_and_deduplicate(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the distinct values and distinct count of each."""
    for list_values in np.split(values, np.cumsum(counts)[:-1]):
        list_values.sort()
    list_indices = ragged.owners(counts)
    run_starts = ragged.find_run_starts(list_indices, values)
    return values[run_starts], np.bincount(
        list_indices[run_starts], minlength=len(counts)
    )
