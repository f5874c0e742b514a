"""Bitmap representation of baskets: one bitmap per item, one bit per basket.

The baskets containing an itemset are the bitwise AND of its items' bitmaps, so one instruction tests 64 baskets
and matches are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit words in each batch's intermediate result, sized to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 16


def build_bitmaps(items: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Build one bitmap per ``vocabulary`` item, with bit ``i`` set if basket ``i`` contains the item.

    An item's index in ``vocabulary`` is its *code*, which is also its row in the result.
    """
    codes = (
        pc.index_in(items.flatten(), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    basket_idx = parent_indices(items)[codes >= 0]
    codes = codes[codes >= 0]
    n_words = (len(items) + 63) // 64
    words = np.zeros(len(vocabulary) * n_words, dtype=np.uint64)
    np.bitwise_or.at(
        words,
        codes * n_words + (basket_idx >> 6),
        np.uint64(1) << (basket_idx & 63).astype(np.uint64),
    )
    return words.reshape(len(vocabulary), n_words)


def parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def popcount(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits (baskets) in each bitmap."""
    return np.add.reduce(np.bitwise_count(bitmaps), axis=-1, dtype=np.uint32).astype(
        np.int64
    )


def intersect_bitmaps(
    bitmaps: np.ndarray, itemsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the bitmaps of equal-sized itemsets, given as rows of item codes, in batches and in input order."""
    batch_size = max(1, _WORDS_PER_BATCH // max(1, bitmaps.shape[1]))
    for start in range(0, len(itemsets), batch_size):
        first, *rest = itemsets[start : start + batch_size].T
        intersection = bitmaps[first]
        for codes in rest:
            intersection &= bitmaps[codes]
        yield intersection


def set_bit_positions(words: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits in a 1-D array of words."""
    return np.flatnonzero(
        np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").view(bool)
    )
