"""Partial and final aggregation of the item-by-item co-occurrence matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.bitmaps import parent_indices

# An item list represents only the pairs whose smaller item is among its first LEADING_ITEMS elements.
LEADING_ITEMS = 256

# Together these limits bound a task's memory usage, regardless of input size.
_ENTRIES_PER_CHUNK = 500_000
_PRODUCTS_PER_STEP = 1 << 19
_CELLS_PER_STRIP = 128


def partial_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``one, others, counts`` strips (matrix row segments) with partial counts for each chunk of ``items``."""
    for items in _rebatch(batches):
        for left_items, right_items, counts in count_tile_pairs(
            pc.list_slice(items, 0, LEADING_ITEMS), items, True, 1
        ):
            row_ends = pc.run_end_encode(left_items).run_ends.to_numpy()
            offsets = np.union1d(
                row_ends, np.arange(0, len(left_items), _CELLS_PER_STRIP)
            ).astype(np.int32)
            lists = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (right_items, counts.cast(pa.int32()))
            )
            yield pa.record_batch(
                [left_items.take(offsets[:-1]), *lists],
                names=["one", "others", "counts"],
            )


def sum_pair_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum strips into one ``one, other, is_whole, support_count`` row per pair. Input must be sorted by ``one``."""
    keys, pending = ["one", "other", "is_whole"], []
    for strips in filter(len, batches):
        rows = parent_indices(strips["others"])
        columns = [
            strips["one"].take(rows),
            strips["others"].flatten(),
            strips["is_whole"].take(rows),
        ]
        pairs = pa.record_batch(
            [*columns, strips["counts"].flatten().cast(pa.int64())],
            names=[*keys, "support_count"],
        )
        grouped = pa.Table.from_batches([*pending, pairs]).group_by(
            keys, use_threads=False
        )
        sums = grouped.aggregate([("support_count", "sum")]).rename_columns(
            pairs.column_names
        )
        is_pending = pc.equal(sums["one"], strips["one"][-1])
        pending = sums.filter(is_pending).to_batches()
        yield from sums.filter(pc.invert(is_pending)).combine_chunks().to_batches()
    yield from pending


def count_tile_pairs(
    left: pa.Array, right: pa.Array, is_diagonal: bool, min_count: int
) -> Iterator[list[pa.Array]]:
    """Yield sorted ``[left item, right item, count]`` batches for pairs that occur at least ``min_count`` times.

    ``left[i]`` and ``right[i]`` list the items of basket ``i`` in the tile's rows and columns. A diagonal tile
    only includes pairs whose left item is the smaller. The tile is processed a few complete rows at a time, so
    memory scales with the input size rather than the number of pairs.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    item_order = pc.sort_indices(encoded.dictionary).to_numpy()
    items = encoded.dictionary.take(item_order)
    n_bits = len(item_order).bit_length()
    row_codes, column_codes = np.split(
        np.argsort(item_order)[encoded.indices.to_numpy()], [len(left.flatten())]
    )
    column_keys = np.sort(parent_indices(right) << n_bits | column_codes)
    basket_idx = parent_indices(left)
    column_codes = column_keys & (1 << n_bits) - 1
    starts = np.searchsorted(
        column_keys, basket_idx << n_bits | (row_codes + 1 if is_diagonal else 0)
    )
    lengths = (
        np.cumsum(pc.list_value_length(right).to_numpy(), dtype=np.int64)[basket_idx]
        - starts
    )

    row_order = np.argsort(
        row_codes.astype(np.min_scalar_type(len(items))), kind="stable"
    )
    row_codes = row_codes[row_order]
    starts = starts[row_order]
    lengths = lengths[row_order]
    step_rows = row_codes[
        np.searchsorted(
            np.cumsum(lengths), np.arange(0, lengths.sum(), _PRODUCTS_PER_STEP), "right"
        )
    ]

    for begin, end in pairwise(
        [*np.unique(np.searchsorted(row_codes, step_rows)), len(row_codes)]
    ):
        spans = lengths[begin:end]
        positions = np.repeat(
            starts[begin:end] - (np.cumsum(spans) - spans), spans
        ) + np.arange(spans.sum())
        pair_keys, counts = np.unique(
            np.repeat(row_codes[begin:end] << n_bits, spans) | column_codes[positions],
            return_counts=True,
        )
        pair_keys = pair_keys[counts >= min_count]
        counts = counts[counts >= min_count]
        yield [
            items.take(pair_keys >> n_bits),
            items.take(pair_keys & (1 << n_bits) - 1),
            pa.array(counts),
        ]


def top_k_mask(items: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
    """Return a boolean mask of the top ``limit`` scores per item, including ties."""
    order = np.lexsort((-scores, items))
    sorted_items = items[order]
    starts = np.flatnonzero(np.diff(sorted_items, prepend=-1))
    lengths = np.diff(starts, append=len(sorted_items))
    is_top_k = np.empty(len(sorted_items), dtype=bool)
    is_top_k[order] = scores[order] >= np.repeat(
        scores[order[starts + np.minimum(lengths, limit) - 1]], lengths
    )
    return is_top_k


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    buffered, n_entries = [], 0
    for batch in batches:
        buffered.append(batch["items"])
        n_entries += len(batch["items"].flatten())
        if n_entries >= _ENTRIES_PER_CHUNK:
            yield pa.concat_arrays(buffered)
            buffered, n_entries = [], 0
    if n_entries:
        yield pa.concat_arrays(buffered)
