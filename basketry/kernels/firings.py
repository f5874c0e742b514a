"""Apply association rules to a stream of baskets using bitmaps. Rule firings are aggregated within the task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.bitmaps import (
    build_bitmaps,
    intersect_bitmaps,
    parent_indices,
    set_bit_positions,
)

# Limits baskets x rules per slice, which also bounds the number of firings in a slice.
_CHECKS_PER_SLICE = 1 << 24

# Sentinel for a view with no timestamp. The view counts toward an antecedent, but never determines
# the firing time or suppresses a firing.
UNKNOWN_TIME = -(2**63)


class RulePage:
    """A page of ``itemset, k, confidence`` rules, where the last item of each itemset is the consequent.

    Rule IDs are assigned by descending confidence, then ascending consequent, so the best rule has the lowest ID.
    """

    def __init__(self, table: pa.Table):
        encoded = pc.list_flatten(table["itemset"]).combine_chunks().dictionary_encode()
        codes, sizes = (
            encoded.indices.to_numpy().astype(np.int64),
            table["k"].to_numpy(),
        )
        self._items, ends = encoded.dictionary, np.cumsum(sizes)
        candidates = pa.table(
            {
                "item": self._items.take(codes[ends - 1]),
                "confidence": table["confidence"],
            }
        )
        order = pc.sort_indices(
            candidates, [("confidence", "descending"), ("item", "ascending")]
        ).to_numpy()
        self._offers, sizes, ends = (
            candidates.take(order).combine_chunks().to_batches()[0],
            sizes[order],
            ends[order],
        )
        self._consequents = np.unique(codes[ends - 1], return_inverse=True)[1]
        self._n_consequents = self._consequents.max() + 1
        self._groups = [
            (
                np.flatnonzero(sizes == k),
                codes[ends[sizes == k, None] + np.arange(-k, 0)],
            )
            for k in np.unique(sizes[sizes > 1])
        ]

    def recommend(
        self, baskets: Iterator[pa.RecordBatch], limit: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``basket_id, item, score, n_rules, place`` for the top ``limit`` items not already in each basket."""
        no_rule = np.int32(len(self._offers))
        for batch in self._in_slices(baskets):
            bitmaps = build_bitmaps(batch["items"], self._items)
            best_rules = np.full(len(batch) * self._n_consequents, no_rule)
            n_rules = np.zeros(len(best_rules), np.int32)
            for rule_ids, codes, antecedent_bitmaps in self._holders(bitmaps):
                rule_idx, rows = _find_set_bits(
                    antecedent_bitmaps & ~bitmaps[codes[:, -1]]
                )
                flat_idx = (
                    rows * self._n_consequents + self._consequents[rule_ids][rule_idx]
                )
                np.minimum.at(best_rules, flat_idx, rule_ids.astype(np.int32)[rule_idx])
                np.add.at(n_rules, flat_idx, np.int32(1))
            best_rules = np.sort(best_rules.reshape(len(batch), -1))[:, :limit]
            rows, ranks = np.nonzero(best_rules < no_rule)
            rule_idx = best_rules[rows, ranks]
            counts = n_rules[
                rows * self._n_consequents + self._consequents[rule_idx]
            ].astype(np.int64)
            columns = [
                batch["basket_id"].take(rows),
                *self._offers.take(rule_idx).columns,
                counts,
                np.int32(ranks + 1),
            ]
            yield pa.record_batch(
                columns, names=["basket_id", "item", "score", "n_rules", "place"]
            )

    def first_firings(
        self, timelines: Iterator[pa.RecordBatch], since: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first firing after ``since`` per basket and consequent, from ``items`` and integer ``times``."""
        for batch in self._in_slices(timelines):
            if not (firings := list(self._timed_firings(batch))):
                continue
            rows, rule_ids, times = map(np.concatenate, zip(*firings))
            group_keys = 2 * (
                rows * self._n_consequents + self._consequents[rule_ids]
            ) + (times > since)
            order = np.lexsort((rule_ids, times, group_keys))
            first_idx = order[np.diff(group_keys[order], prepend=-1) != 0]
            is_after_cutoff = times[first_idx] > since
            is_repeat = np.diff(group_keys[first_idx], prepend=-2) == 1
            first_idx = first_idx[is_after_cutoff]
            columns = [
                batch["basket_id"].take(rows[first_idx]),
                *self._offers.take(rule_ids[first_idx]).columns,
            ]
            names = ["basket_id", "item", "confidence", "fired_at", "is_repeat"]
            yield pa.record_batch(
                [*columns, times[first_idx], is_repeat[is_after_cutoff]], names=names
            )

    def _timed_firings(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield basket indices, rule IDs and times where an antecedent was complete before its consequent was seen."""
        item_codes = (
            pc.index_in(batch["items"].flatten(), value_set=self._items)
            .fill_null(-1)
            .to_numpy()
        )
        keys = item_codes.astype(np.int64) * len(batch) + parent_indices(batch["items"])
        order = np.argsort(keys)
        sentinel = np.iinfo(np.int64).max
        keys = np.append(keys[order], sentinel)
        times = np.append(batch["times"].flatten().to_numpy()[order], sentinel)
        for rule_ids, codes, antecedent_bitmaps in self._holders(
            build_bitmaps(batch["items"], self._items)
        ):
            rule_idx, rows = _find_set_bits(antecedent_bitmaps)
            lookup_keys = codes.T[:, rule_idx] * len(batch) + rows
            positions = np.searchsorted(keys, lookup_keys)
            seen_at = np.where(
                keys[positions] == lookup_keys, times[positions], sentinel
            )
            completed_at = seen_at[:-1].max(axis=0)
            fired = (completed_at != UNKNOWN_TIME) & (
                (completed_at < seen_at[-1]) | (seen_at[-1] == UNKNOWN_TIME)
            )
            yield rows[fired], rule_ids[rule_idx[fired]], completed_at[fired]

    def _holders(
        self, bitmaps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rule IDs, item codes and antecedent bitmaps for each batch of rules."""
        for rule_ids, codes in self._groups:
            stop = 0
            for antecedent_bitmaps in intersect_bitmaps(bitmaps, codes[:, :-1]):
                start, stop = stop, stop + len(antecedent_bitmaps)
                yield rule_ids[start:stop], codes[start:stop], antecedent_bitmaps

    def _in_slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(64, _CHECKS_PER_SLICE // len(self._offers))
        return (
            batch.slice(start, size)
            for batch in batches
            for start in range(0, len(batch), size)
        )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of every set bit."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = set_bit_positions(bitmaps[bitmap_idx, word_idx])
    return bitmap_idx[bits >> 6], word_idx[bits >> 6] << 6 | bits & 63
