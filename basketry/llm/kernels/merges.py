"""BPE merging: repeatedly merge the lowest-ranked pair in each piece, leftmost first, until no merges remain."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from basketry.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

MAX_CACHED_PIECES = 500_000
# Pieces longer than this are merged individually using a heap, and are not cached.
LONG_PIECE_THRESHOLD = 64

_NO_RANK = 1 << 30


class PairMerger:
    """Encode pre-tokenized pieces as token ids, caching the results.

    Args:
        ranks: Mapping from token to rank, which is also its id. Must include every single-byte token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])
        self._cache: dict[bytes, bytes] = {}

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces and each piece's offset into them."""
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache.clear()
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, unique_pieces))
        short_indices = []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            piece = unique_pieces[index]
            if piece in self._ranks:
                encoded[index] = self._cache[piece] = np.int32(
                    self._ranks[piece]
                ).tobytes()
            elif len(piece) > LONG_PIECE_THRESHOLD:
                encoded[index] = self._merge_one(piece)
            else:
                short_indices.append(index)
        for index, ids in zip(
            short_indices,
            self._merge_many(pieces.dictionary.take(np.array(short_indices, np.int64))),
        ):
            encoded[index] = self._cache[unique_pieces[index]] = ids
        data, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return data.view(np.int32), offsets // 4

    def _merge_many(self, pieces: pa.Array) -> np.ndarray:
        """Encode a batch of pieces, applying one merge per iteration to every piece that still has a mergeable pair."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        rows = offsets_to_row_indices(offsets)
        final_ids, final_rows = [ids[:0]], [rows[:0]]
        while len(ids):
            bounds = run_offsets(rows)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_RANK
            is_active = np.repeat(can_merge, np.diff(bounds))
            final_ids.append(ids[~is_active])
            final_rows.append(rows[~is_active])
            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_positions], is_active[merge_positions + 1] = (
                ranks[merge_positions],
                False,
            )
            ids, rows = ids[is_active], rows[is_active]
        rows = np.concatenate(final_rows)
        ids = np.concatenate(final_ids)[np.argsort(rows, kind="stable")].astype(
            np.int32
        )
        return binary_array(ids, 4 * sizes_to_offsets(np.bincount(rows))).to_numpy(
            zero_copy_only=False
        )

    def _merge_one(self, piece: bytes) -> bytes:
        """Encode a single piece using a min-heap of pairs and a doubly linked list of token start offsets.

        A heap entry becomes stale once either of its tokens has been merged with another.
        """
        size, heap = len(piece), []
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))

        def push_pair(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                stop = next_start[next_start[start]]
                if piece[start:stop] in self._ranks:
                    heapq.heappush(heap, (self._ranks[piece[start:stop]], start, stop))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        ids = [
            self._ranks[piece[start : next_start[start]]]
            for start in range(size)
            if next_start[start]
        ]
        return np.array(ids, np.int32).tobytes()
