"""Randomize shards of baskets using Curveball trades (Strona et al., 2014).

Copies are shuffled to their next shard in the ``parcel`` column, as serialized Arrow batches of
``basket_id, items, shard``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.bitmaps import parent_indices

_TRADES_PER_COPY = 3


def generate_random_copies(
    items: pa.Array, n_copies: int, seed: list[int]
) -> Iterator[pa.Array]:
    """Yield randomized copies of the baskets, a few trade rounds apart, preserving basket sizes and item counts."""
    rng = np.random.default_rng(seed)
    encoded = items.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    basket_idx = parent_indices(items)
    offsets = np.searchsorted(basket_idx, np.arange(len(items) + 1)).astype(np.int32)
    for _ in range(n_copies):
        for _ in range(_TRADES_PER_COPY):
            # Pair the baskets at random, then redistribute the items that appear in only one basket of each pair.
            pair_ids = (rng.permutation(len(items)) // 2)[basket_idx]
            keys, order = _sort_with_indices(pair_ids * len(encoded.dictionary) + codes)
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])[
                : len(keys) + 1
            ]
            swap_idx = order[is_boundary[:-1] & is_boundary[1:]]
            random_keys = pair_ids[swap_idx] << 32 | rng.integers(
                1 << 32, size=len(swap_idx)
            )
            sorted_keys, order = _sort_with_indices(random_keys)
            # Key collisions are rare. Fall back to argsort so that tie-breaking doesn't depend on the sort method.
            codes[swap_idx] = codes[
                swap_idx[
                    (
                        np.argsort(random_keys)
                        if (sorted_keys[1:] == sorted_keys[:-1]).any()
                        else order
                    )
                ]
            ]
        yield pa.ListArray.from_arrays(offsets, encoded.dictionary.take(codes))


def replicate_shards(
    batches: Iterator[pa.RecordBatch], n_copies: int, seed: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield randomized copies of the baskets, reassigned per ``next_shards``. Input must be sorted by ``shard``."""
    slices = (
        (shard_id, batch[rows])
        for batch in batches
        for shard_id, rows in _iter_runs(batch["shard"].to_numpy())
    )
    for shard_id, group in groupby(slices, lambda entry: entry[0]):
        shard = pa.concat_batches([batch for _, batch in group]).sort_by("basket_id")
        next_shards = (
            shard["next_shards"].flatten().to_numpy().reshape(len(shard), n_copies).T
        )
        for items, next_ids in zip(
            generate_random_copies(shard["items"], n_copies, [*seed, 0, shard_id]),
            next_shards,
        ):
            yield pa.record_batch(
                {"basket_id": shard["basket_id"], "items": items, "shard": next_ids}
            )


def pack_shards(
    batches: Iterator[pa.RecordBatch],
    layout: pa.Schema,
    n_shards: int,
    n_tasks: int,
    chunk_size: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize baskets into ``task, parcel`` rows by each task's shard range, about ``chunk_size`` items at a time."""
    for chunk in _rebatch(batches, chunk_size):
        task_ids, order = _sort_with_indices(
            chunk["shard"].to_numpy() * n_tasks // n_shards
        )
        chunk = chunk.cast(layout).take(order)
        payloads = {
            task_id: chunk[rows].serialize().to_pybytes()
            for task_id, rows in _iter_runs(task_ids)
        }
        yield pa.record_batch(
            {
                "task": pa.array(list(payloads), pa.int32()),
                "parcel": list(payloads.values()),
            }
        )


def trade_parcels(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema, n_shards: int, seed: list[int]
) -> Iterator[pa.RecordBatch]:
    """Deserialize and randomize a task's baskets, yielding ``copy, basket_id, items``.

    Each copy consists of ``n_shards`` shards.
    """
    decoded = (
        pa.ipc.read_record_batch(payload.as_buffer(), layout)
        for batch in batches
        for payload in batch["parcel"]
    )
    baskets = pa.concat_batches([pa.RecordBatch.from_pylist([], layout), *decoded])
    order = pc.sort_indices(
        baskets, [("shard", "ascending"), ("basket_id", "ascending")]
    ).to_numpy()
    for shard_id, rows in _iter_runs(baskets["shard"].to_numpy()[order]):
        shard = baskets.take(order[rows])
        for items in generate_random_copies(
            shard["items"], 1, [*seed, *divmod(shard_id, n_shards)]
        ):
            copy_ids = pa.repeat(
                pa.scalar(shard_id // n_shards, pa.int32()), len(items)
            )
            yield pa.record_batch(
                {"copy": copy_ids, "basket_id": shard["basket_id"], "items": items}
            )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys in ascending order and return them with their original indices.

    When they fit, the indices are packed into the keys' low bits, since sorting values is much faster than argsort.
    """
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << n_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> n_bits, np.bitwise_and(packed, (1 << n_bits) - 1, out=packed)


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, stop in pairwise(
        np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist()
    ):
        yield int(values[start]), slice(start, stop)


def _rebatch(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffered, n_entries = [], 0
    for batch in batches:
        buffered.append(batch)
        n_entries += len(batch["items"].flatten())
        if n_entries >= chunk_size:
            yield pa.concat_batches(buffered)
            buffered, n_entries = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
