"""An inverted-file index of unit vectors with product-quantised residuals (IVF-PQ)."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_N_CODES = 256
_N_ITERATIONS = 8
_SAMPLE_ROWS_PER_LIST = 16
_N_TRIAL_PAIRS = 5_000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Settings for fitting an index.

    Centroids and codebooks are trained on at most ``sample_rows`` vectors; every vector is indexed.
    The number of inverted lists is the square root of the largest group's size, capped at one per
    16 sampled rows. A search probes enough lists to reach the target ``recall`` for pairs exactly
    at the similarity threshold; recall is higher for closer pairs.
    """

    sample_rows: int = 20_000
    recall: float = 0.999
    subspace_width: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Quantizer:
    """A fitted quantiser: inverted-list ``centroids`` and per-subspace residual ``codebooks``."""

    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, group_size: int, threshold: float, config: IndexConfig
    ) -> Self:
        """Fit on unit vectors whose dimension is a multiple of the subspace width."""
        rng = np.random.default_rng(config.seed)
        sample = sample.astype(np.float32)
        n_lists = min(math.isqrt(group_size), len(sample) // _SAMPLE_ROWS_PER_LIST) or 1
        centroids = _k_means(sample, n_lists, rng)
        core_sizes = _in_core(sample, centroids, threshold).sum(axis=0)
        centroids = centroids[np.argsort(-core_sizes, kind="stable")]
        residuals = (
            sample - centroids[_offset_distances(sample, centroids).argmin(axis=1)]
        )
        subspaces = np.split(
            residuals, sample.shape[1] // config.subspace_width, axis=1
        )
        codebooks = np.array([_k_means(part, _N_CODES, rng) for part in subspaces])
        n_probes = _estimate_required_probes(sample, centroids, threshold, rng)
        return cls(
            centroids,
            codebooks,
            int(np.quantile(n_probes, config.recall, method="higher")),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's nearest lists, starting with its assigned list."""
        return _offset_distances(vectors, self.centroids).argsort(axis=1)[
            :, : self.n_probes
        ]

    def cores(self, vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return the id of the most populated core containing each vector, or -1 if none does.

        A centroid's core is the ball around it in which any two vectors have a cosine similarity
        of at least ``threshold``.
        """
        in_core = _in_core(vectors, self.centroids, threshold)
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), -1)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual codes and Euclidean reconstruction error."""
        codes, squared_error = [], 0.0
        for part, codebook in zip(
            self._residual_parts(vectors, list_ids), self.codebooks
        ):
            codes.append(_offset_distances(part, codebook).argmin(axis=1))
            squared_error += np.square(part - codebook[codes[-1]]).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to queries via lookup tables."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        parts = self._residual_parts(queries, list_id)
        for part, codebook, code in zip(parts, self.codebooks, codes.T):
            table = _offset_distances(codebook, part) + np.square(codebook).sum(
                axis=1, keepdims=True
            )
            distances += table[code]
        return distances

    def _residual_parts(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        residuals = (vectors - self.centroids[list_ids]).astype(np.float32)
        return np.split(residuals, len(self.codebooks), axis=1)


def _offset_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    return distances


def _in_core(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    squared_radius = (1 - threshold) / 2 - _ROUNDING_TOLERANCE
    return (
        _offset_distances(vectors, centroids.astype(vectors.dtype))
        <= squared_radius - 1
    )


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(_N_ITERATIONS):
        nearest = _offset_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, axis, len(centroids)) for axis in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids


def _estimate_required_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """For synthetic pairs at ``threshold``, count the probes until one reaches the other's list."""
    first = sample[rng.integers(len(sample), size=_N_TRIAL_PAIRS)]
    orthogonal = rng.standard_normal(first.shape)
    orthogonal -= first * (orthogonal * first).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    second = (threshold * first + math.sqrt(1 - threshold**2) * orthogonal).astype(
        np.float32
    )
    distances = _offset_distances(first, centroids), _offset_distances(
        second, centroids
    )
    ranks = [
        (
            query
            <= np.take_along_axis(query, target.argmin(axis=1, keepdims=True), axis=1)
        ).sum(axis=1)
        for query, target in (distances, distances[::-1])
    ]
    return np.minimum(*ranks)
