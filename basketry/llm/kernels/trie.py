"""Elias-Fano trie storage for one shard of an n-gram model (Pibiri and Venturini, SIGIR 2017).

Level 1 has one node per word in the shard. A node's children are contiguous in the next level, delimited by two
*pointers*. Their word IDs are sorted and offset by the last stored value of the preceding context. Pointers and
word IDs therefore form monotone sequences, which compress to a few bits per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from basketry.llm.kernels.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from basketry.llm.kernels.elias_fano import EliasFano, BitPackedArray
from basketry.llm.kernels.ngrams import zigzag_decode, zigzag_encode


def encode_trie(ngrams: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> bytes:
    """Serialize n-grams, given as zero-padded rows, and their integer weights as a trie.

    The input must include every prefix of every n-gram. Counts are stored for unigrams only.
    """
    word_ids, vocabulary = pd.factorize(np.append(0, ngrams.T), sort=True)
    word_ids = word_ids[1:].reshape(ngrams.T.shape) - 1
    vocabulary = vocabulary[1:]
    lengths = np.count_nonzero(word_ids >= 0, axis=0)
    roots = np.zeros((2, len(vocabulary)), np.int64)
    roots[:, word_ids[0][lengths == 1]] = counts[lengths == 1], weights[lengths == 1]
    sections = [
        vocabulary.view(np.uint64),
        EliasFano.encode(sizes_to_offsets(roots[0])),
        _encode_signed(roots[1]),
    ]

    rows = np.arange(len(ngrams))
    nodes = word_ids[0]
    n_contexts = len(vocabulary)
    for depth in range(1, ngrams.shape[1]):
        reaches_depth = lengths > depth
        rows = rows[reaches_depth]
        weights = weights[reaches_depth]
        lengths = lengths[reaches_depth]
        paths = nodes[reaches_depth] * len(vocabulary) + word_ids[depth][rows]
        level_rows = np.flatnonzero(lengths == depth + 1)
        level_rows = level_rows[np.argsort(paths[level_rows], kind="stable")]
        context_ids, last_word_ids = np.divmod(paths[level_rows], len(vocabulary))
        id_range_sizes = np.zeros(n_contexts, np.int64)
        np.maximum.at(id_range_sizes, context_ids, last_word_ids + 1)
        sections += [
            EliasFano.encode(
                sizes_to_offsets(np.bincount(context_ids, minlength=n_contexts))
            ),
            EliasFano.encode(
                np.append(
                    0, sizes_to_offsets(id_range_sizes)[context_ids] + last_word_ids + 1
                )
            ),
            _encode_signed(weights[level_rows]),
        ]
        nodes = np.searchsorted(paths[level_rows], paths)
        n_contexts = len(level_rows)
    return np.concatenate(
        [np.array([len(sections), *map(len, sections)], np.uint64), *sections]
    ).tobytes()


class Trie:
    """A read-only view of a trie serialized by `encode_trie`."""

    def __init__(self, content: bytes):
        sections = _iter_sections(np.frombuffer(content, np.uint64))
        self._vocabulary = next(sections).view(np.int64)
        self._counts_before = EliasFano(next(sections))
        self._root_weights = BitPackedArray(next(sections))
        self._levels = [
            (EliasFano(pointers), EliasFano(words), BitPackedArray(weights))
            for pointers, words, weights in zip(sections, sections, sections)
        ]
        self.order = len(self._levels) + 1

    def walk(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, return the count of its first word and the total weight of its prefixes in the trie."""
        word_ids = self._numbers(windows)
        word_bits = len(self._vocabulary).bit_length()
        counts, total_weights = np.zeros((2, len(windows)), np.int64)
        active_rows = np.flatnonzero(word_ids[:, 0] >= 0)
        nodes, inverse = unique_with_inverse(word_ids[active_rows, 0])
        counts[active_rows] = (
            self._counts_before[nodes + 1] - self._counts_before[nodes]
        )[inverse]
        total_weights[active_rows] = zigzag_decode(self._root_weights[nodes])[inverse]

        for depth, (pointers, words, weights) in enumerate(self._levels, start=1):
            child_starts = pointers[nodes]
            child_stops = pointers[nodes + 1]
            can_descend = (child_starts < child_stops)[inverse] & (
                word_ids[active_rows, depth] >= 0
            )
            active_rows = active_rows[can_descend]
            queries, inverse = unique_with_inverse(
                inverse[can_descend] << word_bits | word_ids[active_rows, depth]
            )
            context_ids = queries >> word_bits
            positions, found = words.successor(
                words[child_starts][context_ids] + (queries & (1 << word_bits) - 1) + 1
            )
            found &= positions <= child_stops[context_ids]
            nodes = positions[found] - 1
            row_matched = found[inverse]
            active_rows = active_rows[row_matched]
            inverse = (np.cumsum(found) - 1)[inverse[row_matched]]
            total_weights[active_rows] += zigzag_decode(weights[nodes])[inverse]
        return counts, total_weights

    def _numbers(self, windows: np.ndarray) -> np.ndarray:
        """Map each word to its level-1 node index, or -1 if it is out of vocabulary."""
        inverse, unique_words = pd.factorize(windows.ravel(), sort=True)
        idx = np.minimum(
            np.searchsorted(self._vocabulary, unique_words), len(self._vocabulary) - 1
        )
        return np.where(self._vocabulary[idx] == unique_words, idx, -1)[
            inverse
        ].reshape(windows.shape)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices.

    Each value is packed with its index when both fit in an int64, because sort is faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << index_bits | np.arange(len(values)))
    offsets = run_offsets(packed >> index_bits)
    inverse = np.empty(len(values), np.int64)
    inverse[packed & (1 << index_bits) - 1] = offsets_to_row_indices(offsets)
    return packed[offsets[:-1]] >> index_bits, inverse


def _iter_sections(buffer: np.ndarray) -> Iterator[np.ndarray]:
    sizes = buffer[1 : 1 + int(buffer[0])].view(np.int64)
    return iter(np.split(buffer[1 + len(sizes) :], np.cumsum(sizes)[:-1]))


def _encode_signed(values: np.ndarray) -> np.ndarray:
    return BitPackedArray.encode(zigzag_encode(values))
