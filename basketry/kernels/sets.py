"""Support counting, containment matching and forward chaining for a page of itemsets over a stream of baskets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.bitmaps import (
    build_bitmaps,
    intersect_bitmaps,
    popcount,
    set_bit_positions,
)

_BASKETS_PER_BITMAP = 16_384


class ItemsetPage:
    """A page of ``itemset, k`` rows grouped by ``group_cols``, which must include ``k``."""

    def __init__(self, table: pa.Table, group_cols: Sequence[str]):
        sort_keys = [(name, "ascending") for name in group_cols]
        self._table = table.sort_by(sort_keys).combine_chunks()
        encoded = (
            pc.list_flatten(self._table["itemset"]).combine_chunks().dictionary_encode()
        )
        self.items = encoded.dictionary
        group_counts = (
            self._table.group_by(list(group_cols))
            .aggregate([([], "count_all")])
            .sort_by(sort_keys)
        )
        self._labels = group_counts.select(group_cols)
        sizes = group_counts["k"].to_numpy()
        codes = np.split(
            encoded.indices.to_numpy(),
            np.cumsum(sizes * group_counts["count_all"].to_numpy())[:-1],
        )
        self._groups = [group.reshape(-1, size) for group, size in zip(codes, sizes)]

    def count(
        self, baskets: Iterator[pa.RecordBatch], per: str | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``itemset, k, support_count`` for itemsets with nonzero support, optionally grouped by ``per``."""
        totals: dict[pa.Scalar | None, np.ndarray] = {}
        for batch in _in_slices(baskets):
            for value in batch[per].unique() if per else [None]:
                items = (
                    batch["items"].filter(pc.equal(batch[per], value))
                    if per
                    else batch["items"]
                )
                bitmaps = build_bitmaps(items, self.items)
                counts = [
                    popcount(matches)
                    for group in self._groups
                    for matches in intersect_bitmaps(bitmaps, group)
                ]
                totals[value] = totals.get(value, 0) + np.concatenate(counts)
        for value, total in totals.items():
            result = self._table.select(["itemset", "k"]).append_column(
                "support_count", pa.array(total)
            )
            if per:
                result = result.append_column(per, pa.repeat(value, len(result)))
            yield from result.filter(total > 0).to_batches()

    def holders(self, baskets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each basket once per group in which it matches an itemset, with the group columns appended."""
        for batch in _in_slices(baskets):
            bitmaps = build_bitmaps(batch["items"], self.items)
            for index, group in enumerate(self._groups):
                union = np.bitwise_or.reduce(
                    [
                        np.bitwise_or.reduce(matches)
                        for matches in intersect_bitmaps(bitmaps, group)
                    ]
                )
                matched = batch.take(set_bit_positions(union))
                for name in self._labels.column_names:
                    matched = matched.append_column(
                        name, pa.repeat(self._labels[name][index], len(matched))
                    )
                yield matched

    def chain_forward(
        self, baskets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``basket_id, item, step`` for the items inferred by forward chaining to a fixed point.

        Each itemset is treated as a rule whose last item is the consequent.
        """
        for batch in _in_slices(baskets):
            bitmaps = build_bitmaps(batch["items"], self.items)
            step = 0
            while (added := self._consequents(bitmaps) & ~bitmaps).any():
                bitmaps |= added
                step += 1
                codes, word_idx = np.nonzero(added)
                entry_idx, bits = np.divmod(
                    set_bit_positions(added[codes, word_idx]), 64
                )
                basket_ids = batch["basket_id"].take(word_idx[entry_idx] * 64 + bits)
                items = self.items.take(codes[entry_idx])
                steps = pa.repeat(pa.scalar(step, pa.int32()), len(items))
                yield pa.record_batch(
                    {"basket_id": basket_ids, "item": items, "step": steps}
                )

    def _consequents(self, bitmaps: np.ndarray) -> np.ndarray:
        implied = np.zeros_like(bitmaps)
        for rules in self._groups:
            for consequent, matches in zip(
                rules[:, -1],
                chain.from_iterable(intersect_bitmaps(bitmaps, rules[:, :-1])),
            ):
                implied[consequent] |= matches
        return implied


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the bitmap size, regardless of the session's Arrow batch size."""
    for batch in batches:
        for start in range(0, len(batch), _BASKETS_PER_BITMAP):
            yield batch.slice(start, _BASKETS_PER_BITMAP)
