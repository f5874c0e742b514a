"""N-gram counts and smoothed weights for a single shard.

N-grams are sharded by their first two words, so contexts of two or more words are complete within a shard.
The *statistics* of unigrams and of n-gram suffixes must be aggregated across shards. For each of these, they are
its count, the total count of its continuations, and the number of distinct continuations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from basketry.llm.kernels.ngrams import START
from basketry.llm.kernels.trie import unique_with_inverse


@dataclass(frozen=True)
class CountedShard:
    """N-gram counts grouped by *depth*, which is the n-gram length minus one.

    At depth 0, ``paths`` holds the vocabulary. At greater depths, a path encodes an n-gram as
    ``context_index * vocab_size + last_word_index``. Paths are sorted in ascending order within each depth.
    """

    paths: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(
        cls, windows: np.ndarray, window_counts: np.ndarray, min_count: int
    ) -> CountedShard:
        """Count the prefixes of zero-padded windows, pruning those of two or more words below ``min_count``."""
        word_ids, vocabulary = pd.factorize(np.append(0, windows), sort=True)
        word_ids = word_ids[1:].reshape(windows.shape) - 1
        vocabulary = vocabulary[1:]
        active_rows = np.arange(len(windows))
        nodes = word_ids[:, 0]
        paths = [vocabulary]
        counts = [_sum_by_index(nodes, window_counts, len(vocabulary))]
        for column in word_ids.T[1:]:
            has_word = column[active_rows] >= 0
            active_rows = active_rows[has_word]
            level_paths, nodes = unique_with_inverse(
                nodes[has_word] * len(vocabulary) + column[active_rows]
            )
            level_counts = _sum_by_index(
                nodes, window_counts[active_rows], len(level_paths)
            )
            keep_mask = level_counts >= min_count
            if not keep_mask.all():
                active_rows = active_rows[keep_mask[nodes]]
                nodes = (np.cumsum(keep_mask) - 1)[nodes[keep_mask[nodes]]]
            paths.append(level_paths[keep_mask])
            counts.append(level_counts[keep_mask])
        return cls(paths, counts)

    @classmethod
    def decode(cls, content: pa.Buffer, order: int) -> CountedShard:
        """Deserialize a shard written by `encode`."""
        table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        depth_offsets = np.searchsorted(
            table["depth"].to_numpy(), np.arange(1, order, dtype=np.int32)
        )
        return cls(
            *(
                np.split(table[name].to_numpy(), depth_offsets)
                for name in ("path", "count")
            )
        )

    def encode(self) -> pa.Buffer:
        """Serialize the shard to an in-memory Parquet file."""
        depths = np.repeat(
            np.arange(len(self.paths), dtype=np.int32), list(map(len, self.paths))
        )
        table = pa.table(
            {
                "depth": depths,
                "path": np.concatenate(self.paths),
                "count": np.concatenate(self.counts),
            }
        )
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding="DELTA_BINARY_PACKED",
        )
        return sink.getvalue()

    def grams(self) -> np.ndarray:
        """Return all n-grams as zero-padded rows, ordered by depth."""
        order = len(self.paths)
        return np.concatenate(
            [
                np.pad(rows, ((0, 0), (0, order - rows.shape[1])))
                for rows in _decode_ngrams(self.paths)
            ]
        )

    def needs(self) -> list[np.ndarray]:
        """Return the n-grams whose statistics `weights` requires, for every depth except the last."""
        return _decode_ngrams(self._suffixes[0])

    def statistics(self, ngrams: np.ndarray) -> np.ndarray:
        """Return this shard's partial statistics for n-grams of equal length, in `n_statistics` columns."""
        nodes = self._numbers.get_indexer(ngrams[:, 0])
        for level_paths, column in zip(self.paths[1:], ngrams.T[1:]):
            word_ids = self._numbers.get_indexer(column)
            paths = np.where(word_ids < 0, -1, nodes * len(self._numbers) + word_ids)
            idx = np.searchsorted(level_paths, paths)
            nodes = (
                np.where(level_paths.take(idx, mode="clip") == paths, idx, -1)
                if len(level_paths)
                else idx - 1
            )
        return self._statistics[ngrams.shape[1] - 1].take(nodes, axis=0)

    def weights(
        self, statistics: list[np.ndarray], discount: float, total: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word and the telescoped log10 weight of each row of `grams`."""

        def compute_backoff(stats: np.ndarray) -> np.ndarray:
            return 1 - (stats[:, 1] - discount * stats[:, 2]) / np.maximum(
                stats[:, 0], 1
            )

        suffix_indices = self._suffixes[1]
        order = len(self.paths)
        context_counts = statistics[0][:, 0]
        backoffs = compute_backoff(statistics[0])
        token_counts = np.where(self.paths[0] == START, 0, context_counts)
        weights = [np.log10(token_counts + 1) + np.log10(backoffs)]
        for depth in range(1, order):
            context_ids, word_ids = self._links[depth]
            lower_order_prob = ((token_counts + 1) / total)[word_ids]
            for suffix_depth in range(1, depth):
                ctx_stats = statistics[suffix_depth - 1]
                idx = suffix_indices[depth - 1, suffix_depth - 1][context_ids]
                prob = (
                    statistics[suffix_depth][suffix_indices[depth, suffix_depth], 0]
                    - discount
                ) / ctx_stats[idx, 0]
                lower_order_prob = (
                    prob + compute_backoff(ctx_stats)[idx] * lower_order_prob
                )
            prob = (self.counts[depth] - discount) / context_counts[context_ids]
            weights.append(
                np.log10(prob / (backoffs[context_ids] * lower_order_prob) + 1)
            )
            if depth < order - 1:
                context_counts = self.counts[depth]
                backoffs = compute_backoff(self._continuations(depth))
                weights[-1] += np.log10(backoffs)
        return token_counts, np.concatenate(weights)

    def _continuations(self, depth: int) -> np.ndarray:
        context_ids = self.paths[depth + 1] // len(self.paths[0])
        n_contexts = len(self.paths[depth])
        continuation_sums = _sum_by_index(
            context_ids, self.counts[depth + 1], n_contexts
        )
        return np.column_stack(
            [
                self.counts[depth],
                continuation_sums,
                np.bincount(context_ids, minlength=n_contexts),
            ]
        )

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(self.paths[0])

    @cached_property
    def _statistics(self) -> list[np.ndarray]:
        """Statistics tables by depth, each ending in a sentinel row of zeros for n-grams not in this shard."""
        order = len(self.paths)
        tables = (
            (
                self._continuations(depth)
                if n_statistics(depth, order) > 1
                else self.counts[depth][:, None]
            )
            for depth in range(order - 1)
        )
        return [np.pad(table, ((0, 1), (0, 0))) for table in tables]

    @cached_property
    def _links(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {
            depth: _split_paths(self.paths[depth], len(self.paths[0]))
            for depth in range(1, len(self.paths))
        }

    @cached_property
    def _suffixes(self) -> tuple[list[np.ndarray], dict[tuple[int, int], np.ndarray]]:
        """The paths of all proper suffixes, and each n-gram's index into them, keyed by ``(depth, suffix_depth)``."""
        order, paths = len(self.paths), self.paths[:1]
        indices = {(depth, 0): word_ids for depth, (_, word_ids) in self._links.items()}
        for suffix_depth in range(1, order - 1):
            depths = range(suffix_depth + 1, order)
            suffix_paths = [
                indices[depth - 1, suffix_depth - 1][self._links[depth][0]]
                * len(paths[0])
                + indices[depth, 0]
                for depth in depths
            ]
            level_paths, inverse = unique_with_inverse(np.concatenate(suffix_paths))
            paths.append(level_paths)
            for depth, depth_indices in zip(
                depths, np.split(inverse, np.cumsum(list(map(len, suffix_paths))))
            ):
                indices[depth, suffix_depth] = depth_indices
        return paths, indices


def n_statistics(depth: int, order: int) -> int:
    """Return the number of statistics columns at a depth.

    The longest suffixes are never the context of another suffix, so they only need their count.
    """
    return 1 if 0 < depth == order - 2 else 3


def _decode_ngrams(paths: list[np.ndarray]) -> list[np.ndarray]:
    """Decode the paths of each depth into a matrix of words with one row per n-gram."""
    levels = [paths[0][:, None]]
    for level_paths in paths[1:]:
        context_ids, word_ids = _split_paths(level_paths, len(paths[0]))
        levels.append(
            np.column_stack([levels[-1].take(context_ids, axis=0), paths[0][word_ids]])
        )
    return levels


def _split_paths(paths: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    context_ids = paths // vocab_size
    return context_ids, paths - context_ids * vocab_size


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
