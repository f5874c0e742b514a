"""Encode texts as n-grams of integer word codes, varint-packed to about two bytes per word to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    run_offsets,
)
from basketry.llm.kernels.texts import Words, row_hashes

# Zero is reserved for padding. The start and end markers use these values as both their hashes and their codes.
START, END = 1, 2


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of the lowercased texts, each wrapped in START and END, and the per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    offsets = words.offsets + 2 * np.arange(len(texts) + 1)
    tokens = np.zeros(offsets[-1], np.int64)
    tokens[offsets[:-1]], tokens[offsets[1:] - 1] = START, END
    tokens[tokens == 0] = (words.hashes() >> 2 | 1 << 62).view(np.int64)
    return tokens, offsets


class CodeBook:
    """Dictionary encoding for frequent words, given their hashes by descending frequency. Others keep their hashes."""

    def __init__(self, ranked_hashes: np.ndarray):
        self._by_code = pd.Index(np.append([0, START, END], ranked_hashes))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map each token hash to its code."""
        codes = self._by_code.get_indexer(hashes)
        return np.where(codes < 0, hashes, codes)

    def windows(self, texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``size`` codes starting at each token, zero-padded at the end of its text, and per-text offsets."""
        tokens, offsets = hash_tokens(texts)
        windows = np.zeros((len(tokens), size), np.int64)
        windows[:, 0] = self.codes(tokens)
        for column in range(1, size):
            windows[:-1, column] = windows[1:, column - 1]
            windows[offsets[1:] - 1, column] = 0
        return windows, offsets


def tally(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with their summed count as the last column, and their hashes, sorted by hash."""
    hashes = row_hashes(list(ngrams.T))
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    unique_indices = order[offsets[:-1]]
    return (
        np.column_stack(
            [
                ngrams.take(unique_indices, axis=0),
                np.diff(sizes_to_offsets(counts[order])[offsets]),
            ]
        ),
        hashes[unique_indices],
    )


def pack_varints(table: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each range of rows as a single binary value of base-128 varints."""
    values = table.ravel()
    sizes = np.ones(len(values), np.uint8) + (values >= 1 << 7) + (values >= 1 << 14)
    large_indices = np.flatnonzero(values >= 1 << 21)
    sizes[large_indices] = np.searchsorted(
        1 << np.arange(0, 63, 7), values[large_indices], "right"
    )
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[starts[1:] - 1] &= 0x7F
    return binary_array(data, starts[offsets * table.shape[1]])


def unpack(packed: pa.Array, n_columns: int) -> np.ndarray:
    """Deserialize the binary values produced by `pack_varints` into a single table with ``n_columns`` columns."""
    data = np.append(np.uint8(0), flatten_bytes(packed)[0])
    ends = np.flatnonzero(data < 0x80)[1:]
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 0x7F)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        still_pending = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values.reshape(-1, n_columns)


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative codes, so that values near zero get small codes."""
    return values << 1 ^ values >> 63


def zigzag_decode(codes: np.ndarray) -> np.ndarray:
    """Map ZigZag codes back to signed integers. Inverse of `zigzag_encode`."""
    return codes >> 1 ^ -(codes & 1)
