"""Sparse hashed n-gram features, with lightweight spherical k-means and logistic regression trainers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from basketry.llm.kernels.arrays import offsets_to_row_indices, row_sums, run_offsets

# A slice has at most 2 ** 12 rows, which leaves this many bits of the 32-bit sort key for the hash bucket.
MAX_HASH_BITS = 20


class SparseRows(NamedTuple):
    """Sparse matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices and values of each row."""
        return (
            (self.buckets[start:stop], self.values[start:stop])
            for start, stop in pairwise(self.offsets)
        )

    def normalised(self) -> SparseRows:
        """Return the matrix with each non-empty row scaled to unit L2 norm."""
        norms = np.sqrt(row_sums(np.square(self.values), self.offsets)).astype(
            np.float32
        )
        return self._replace(
            values=self.values / np.repeat(norms, np.diff(self.offsets))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return row_sums(weights.take(self.buckets) * self.values, self.offsets)

    def dense(self, n_features: int) -> np.ndarray:
        """Convert to a dense matrix with ``n_features`` columns."""
        matrix = np.zeros((len(self.offsets) - 1, n_features), np.float32)
        matrix[offsets_to_row_indices(self.offsets), self.buckets] = self.values
        return matrix


def hashed_counts(
    symbols: np.ndarray, offsets: np.ndarray, ngram_sizes: Sequence[int], hash_bits: int
) -> SparseRows:
    """Count the n-grams in each row of 32-bit symbols, hashed into ``2 ** hash_bits`` buckets."""
    row_prefixes = offsets_to_row_indices(offsets) << hash_bits
    hashes = np.ones(len(symbols) + 1, np.uint32)
    keys = []
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (hashes[:-1] + symbols[size - 1 :]) * np.uint32(0x9E3779B1)
        if size in ngram_sizes:
            start_prefixes = row_prefixes[: len(hashes)]
            keys.append(
                (start_prefixes | hashes >> 32 - hash_bits)[
                    start_prefixes == row_prefixes[size - 1 :]
                ]
            )
    keys = np.concatenate(keys)
    keys.sort()
    bounds = run_offsets(keys)
    keys = keys[bounds[:-1]]
    row_offsets = np.searchsorted(
        keys >> hash_bits, np.arange(len(offsets), dtype=np.uint32)
    )
    return SparseRows(
        row_offsets,
        (keys & (1 << hash_bits) - 1).view(np.int32),
        np.diff(bounds).astype(np.float32),
    )


def spherical_k_means(vectors: np.ndarray, k: int, n_steps: int = 10) -> np.ndarray:
    """Cluster unit vectors and return up to ``k`` unit centroids, initialized from the first ``k`` vectors."""
    centroids = vectors[:k]
    for _ in range(n_steps):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def fit_logistic(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    n_steps: int,
    learning_rate: float = 2.0,
) -> np.ndarray:
    """Fit logistic regression weights to roughly unit-norm sparse rows, using SGD with linear learning rate decay."""
    weights = np.zeros(n_features, np.float32)
    for step, index in enumerate(
        np.random.default_rng(0).integers(len(rows), size=n_steps)
    ):
        buckets, values = rows[index]
        error = (
            int(labels[index])
            - 0.5
            - 0.5 * math.tanh(0.5 * float(weights.take(buckets) @ values))
        )
        weights[buckets] += learning_rate * (1 - step / n_steps) * error * values
    return weights
