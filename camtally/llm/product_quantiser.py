"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual is split
into subvectors, and each subvector is encoded as the one-byte index of its nearest codeword.

Two lists are separated by the hyperplane halfway between their centroids. For two vectors on
opposite sides, their distances to it sum to at most the distance between them, so at least one
vector of a matching pair is within half the distance threshold of it. Probing every list whose
hyperplane is that close therefore finds all matches, for any data distribution and any centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from camtally.llm.arrays import lengths_to_offsets

_SUBSPACE_WIDTH = 8
_CODEBOOK_SIZE = 256
_VECTORS_PER_CENTROID = 32
_K_MEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class ProductQuantiser:
    centroids: np.ndarray
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
    ) -> ProductQuantiser:
        """Fit the centroids and codebooks on a sample of unit vectors.

        `recall` sets the probe radius as a fraction of the radius needed to find every pair with a
        similarity of at least `min_cosine`.
        """
        rng = np.random.default_rng(0)
        centroids = _fit_k_means(sample, n_lists, rng)
        subvectors = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        codebooks = np.stack(
            [_fit_k_means(subspace, _CODEBOOK_SIZE, rng) for subspace in subvectors]
        )
        return cls(centroids, codebooks, recall * (2 - 2 * min_cosine) ** 0.5 / 2)

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the inverted list each vector is assigned to."""
        return _find_nearest_centroids(unit_vectors, self.centroids)

    def probes(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists each vector probes, including its own, as flattened ids and offsets."""
        centroids = self.centroids.astype(np.float64)
        probe_lists = []
        counts = []
        for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            distances = _squared_distances(unit_vectors[rows], centroids)
            excess_distances = distances - np.take_along_axis(
                distances, list_ids[rows, None], axis=1
            )
            centroid_distances = np.sqrt(
                _squared_distances(centroids[list_ids[rows]], centroids).clip(0)
            )
            should_probe = (
                excess_distances
                <= 2 * centroid_distances * self.reach + _ROUNDING_MARGIN
            )
            probe_lists.append(np.nonzero(should_probe)[1].astype(np.int32))
            counts.append(should_probe.sum(axis=1))
        return np.concatenate(probe_lists), lengths_to_offsets(np.concatenate(counts))

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and its Euclidean reconstruction error."""
        subvectors = _split_subspaces(unit_vectors - self.centroids[list_ids])
        codes = np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(subvectors, self.codebooks)]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8, order="C"), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances using lookup tables.

        Rows are the encoded vectors of one list, and columns are the exact query vectors.
        """
        distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        subvectors = _split_subspaces(unit_vectors - self.centroids[list_id])
        for subspace, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subspace)[code]
        return distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Reshape vectors to (subspace, vector, component), zero-padding the last subspace."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % _SUBSPACE_WIDTH))
    )
    return padded.reshape(len(vectors), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = np.empty(len(vectors), np.int32)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        assignments[rows] = _squared_distances(
            vectors[rows].astype(np.float32), centroids
        ).argmin(axis=1)
    return assignments


def _fit_k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    vectors = rng.permutation(vectors)[: n_clusters * _VECTORS_PER_CENTROID].astype(
        np.float32
    )
    centroids = vectors[:n_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in vectors.T
            ],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
