"""Content-defined chunking that splits at word boundaries where a Gear rolling hash has a local minimum."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketry.llm.kernels.arrays import run_offsets
from basketry.llm.kernels.texts import Words, row_hashes

# A 32-bit Gear hash depends only on the last 32 bytes, which span at most 16 words.
GEAR_WORDS = 16

_GEAR_TABLE = (row_hashes([np.arange(256)] * 3) >> 32).astype(np.uint32)


class Chunks(NamedTuple):
    """Chunks as word ranges ``[first, stop)``. Passages that start in ``[low, high)`` contain the chunk."""

    first: np.ndarray
    stop: np.ndarray
    digest: np.ndarray
    low: np.ndarray
    high: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = 2 * hash + gear[byte]`` at each byte, vectorized by recursive doubling."""
    hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8, 16):
        hashes[span:] += hashes[:-span] << span
    return hashes


def split_into_chunks(words: Words, passage_words: int) -> Chunks:
    """Split words into chunks so that every passage contains a complete chunk determined only by that passage.

    In each sliding window of ``window_size`` word boundaries, the one with the lowest hash is a cut point. Unlike
    testing the hash's low bits, this bounds the chunk length without depending on the previous cut point. A chunk's
    digest includes the hash at its starting cut point, so that one- or two-word chunks do not match by chance.
    """
    passage_starts = words.window_starts(passage_words)
    if not len(passage_starts):
        return Chunks(*np.zeros((5, 0), np.int64))
    window_size = (passage_words - GEAR_WORDS + 1) // 2
    boundary_hashes = gear_hashes(words.data)[words.starts - 1]
    min_positions = sliding_window_view(boundary_hashes, window_size).argmin(axis=1)
    min_positions += np.arange(len(min_positions))
    cut_points = min_positions[run_offsets(min_positions)[:-1]]

    anchors = min_positions[passage_starts + GEAR_WORDS]
    bounds = run_offsets(anchors)
    first = anchors[bounds[:-1]]
    stop = cut_points[np.searchsorted(cut_points, first) + 1]
    digest = row_hashes([words.digests(first, stop), boundary_hashes[first]]).view(
        np.int64
    )
    return Chunks(
        first,
        stop,
        digest,
        passage_starts[bounds[:-1]],
        passage_starts[bounds[1:] - 1] + 1,
    )
