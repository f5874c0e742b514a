"""Depth-first search for the frequent itemsets in one shard of baskets (Zaki's Eclat, using bitmaps)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.bitmaps import build_bitmaps, popcount

_SETS_PER_BATCH = 50_000

# A prefix of item codes, the codes that extend it, and the support count of each extension.
PrefixClass = tuple[tuple[int, ...], np.ndarray, np.ndarray]
# Itemsets as lists of items, and their support counts.
ItemsetBatch = tuple[pa.Array, pa.Array]


def find_frequent_itemsets(
    items: pa.Array, min_count: int, max_size: int | None
) -> Iterator[ItemsetBatch]:
    """Yield batches of unsorted itemsets that occur in at least ``min_count`` baskets, with their support counts."""
    vocabulary = _find_frequent_items(items, min_count)
    pending: dict[int, list[PrefixClass]] = defaultdict(list)
    n_pending = 0
    for prefix_class in _search_prefix_classes(
        build_bitmaps(items, vocabulary), min_count, max_size
    ):
        pending[len(prefix_class[0])].append(prefix_class)
        n_pending += len(prefix_class[1])
        if n_pending >= _SETS_PER_BATCH:
            yield from (
                _decode(*_expand_prefix_classes(classes), vocabulary)
                for classes in pending.values()
            )
            pending.clear()
            n_pending = 0
    yield from (
        _decode(*_expand_prefix_classes(classes), vocabulary)
        for classes in pending.values()
    )


def limit_to_budget(
    batches: Iterator[ItemsetBatch], budget: float
) -> Iterator[ItemsetBatch]:
    """Yield batches until the itemset count exceeds ``budget``, then yield an empty itemset as a sentinel and stop."""
    for itemsets, counts in batches:
        budget -= len(itemsets)
        if budget < 0:
            yield pa.array([[]], itemsets.type), pa.array([0], counts.type)
            return
        yield itemsets, counts


def _find_frequent_items(items: pa.Array, min_count: int) -> pa.Array:
    """Return the frequent items in ascending order of support, which keeps the extension lists short."""
    item_counts = pc.value_counts(items.flatten())
    item_counts = item_counts.filter(
        pc.greater_equal(item_counts.field("counts"), min_count)
    )
    return item_counts.field("values").take(
        pc.sort_indices(item_counts.field("counts"))
    )


def _search_prefix_classes(
    bitmaps: np.ndarray, min_count: int, max_size: int | None
) -> Iterator[PrefixClass]:
    """Yield the frequent itemsets as prefix classes, in lexicographic order of item codes within each size."""

    def extend(
        prefix: tuple[int, ...], codes: np.ndarray, tidsets: np.ndarray
    ) -> Iterator[PrefixClass]:
        counts = popcount(tidsets)
        frequent_idx = np.flatnonzero(counts >= min_count)
        if len(frequent_idx):
            codes = codes[frequent_idx]
            yield prefix, codes, counts[frequent_idx]
            if len(prefix) + 1 != max_size:
                tidsets = tidsets[frequent_idx]
                for index in range(1, len(codes)):
                    yield from extend(
                        (*prefix, codes[index - 1]),
                        codes[index:],
                        tidsets[index:] & tidsets[index - 1],
                    )

    return extend((), np.arange(len(bitmaps)), bitmaps)


def _expand_prefix_classes(classes: list[PrefixClass]) -> tuple[np.ndarray, np.ndarray]:
    """Expand prefix classes with equal prefix length into rows of item codes and their support counts."""
    prefixes, extensions, counts = zip(*classes)
    prefix_rows = np.repeat(
        np.array(prefixes, dtype=np.int64), [len(codes) for codes in extensions], axis=0
    )
    return np.column_stack([prefix_rows, np.concatenate(extensions)]), np.concatenate(
        counts
    )


def _decode(
    itemsets: np.ndarray, counts: np.ndarray, vocabulary: pa.Array
) -> ItemsetBatch:
    offsets = np.arange(len(itemsets) + 1, dtype=np.int32) * itemsets.shape[1]
    return pa.ListArray.from_arrays(
        offsets, vocabulary.take(itemsets.ravel())
    ), pa.array(counts)
