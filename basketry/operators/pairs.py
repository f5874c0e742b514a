"""Exact pair co-occurrence counts for catalogues that are too large or sparse for bitmaps.

The counts are the product of the basket-by-item matrix with itself. Each task computes the product for its baskets in
chunks and emits per-item arrays of partial counts (strips), which are summed downstream. Each pair is shuffled at most
once per basket containing it, in an array rather than as a row. Task count scales with the input to bound task size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.kernels.products import LEADING_ITEMS, partial_strips, sum_pair_strips
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.partitioning import (
    HotKeys,
    repartition_by_row_count,
    get_task_slots,
)

PRODUCTS_PER_TASK = 16_000_000
LONG_BASKET = 3_000

_MOST_SET_ASIDE = 62
# Cost of processing one view, measured in pair products.
_VIEW_COST = 8

# Filters a batch of `one, other, support_count` rows whose counts are final.
PairFilter = Callable[[pa.RecordBatch], pa.RecordBatch]


class PairCounter:
    """Counts item co-occurrences. The input views must be distinct and are scanned several times."""

    def __init__(self, views: DataFrame):
        self._views = views.select("basket_id", "item")
        self._n_views = self._views.count()
        baskets = repartition_by_row_count(
            self._views.select("basket_id"), self._n_views, "basket_id"
        ).groupBy("basket_id")
        self._lengths = baskets.agg(F.count("*").alias("length"))
        stats = self._lengths.selectExpr(
            "sum(pow(length, 2)) / 2", "max(length)"
        ).first()
        self._products, self._longest = (value or 0 for value in stats)

    def longest_baskets(self, limit: int) -> dict[Any, int]:
        """Return ``{basket_id: length}`` for up to ``limit`` baskets that are long enough to cause skew."""
        if limit < 1 or self._longest <= LONG_BASKET:
            return {}
        long_baskets = self._lengths.filter(F.col("length") > LONG_BASKET).orderBy(
            F.desc("length"), "basket_id"
        )
        return dict(long_baskets.take(min(limit, _MOST_SET_ASIDE)))

    def count(
        self,
        min_count: int = 1,
        deferred_baskets: dict[Any, int] | None = None,
        pair_filter: PairFilter | None = None,
    ) -> DataFrame:
        """Return ``item_a, item_b, support_count`` (``item_a < item_b``) for pairs in at least ``min_count`` baskets.

        ``deferred_baskets`` are not expanded into pairs; they only increment the counts of pairs found elsewhere.
        The default, up to ``min_count - 1`` of the longest baskets, is lossless because those alone cannot bring
        a pair to ``min_count``. ``pair_filter`` can prune more pairs within each task.
        """
        deferred_baskets = (
            self.longest_baskets(min_count - 1)
            if deferred_baskets is None
            else deferred_baskets
        )
        regular_views = (
            self._views.filter(~F.col("basket_id").isin(*deferred_baskets))
            if deferred_baskets
            else self._views
        )
        n_products = max(
            0,
            self._products - sum(length**2 / 2 for length in deferred_baskets.values()),
        )
        counts = self._multiply(
            regular_views,
            n_products,
            max(1, min_count - len(deferred_baskets)),
            pair_filter,
        )
        if deferred_baskets:
            counts = self._add_baskets(counts, list(deferred_baskets))
        return counts.filter(F.col("support_count") >= min_count)

    def _multiply(
        self,
        views: DataFrame,
        n_products: float,
        min_count: int,
        pair_filter: PairFilter | None,
    ) -> DataFrame:
        """Count pairs. Only unsalted items have final counts in one task, so the filters apply only to those."""
        total_cost = n_products + _VIEW_COST * self._n_views
        n_tasks = max(
            get_task_slots(views.sparkSession),
            math.ceil(total_cost / PRODUCTS_PER_TASK),
        )
        baskets = views.repartition(n_tasks, "basket_id").groupBy("basket_id")
        baskets = baskets.agg(
            F.sort_array(F.collect_list("item")).alias("items")
        ).filter("size(items) > 1")
        suffixes = baskets.withColumn(
            "start", F.expr(f"explode(sequence(1, size(items) - 1, {LEADING_ITEMS}))")
        )
        suffixes = suffixes.withColumn(
            "items", F.expr("slice(items, start, size(items))")
        )
        if self._longest**2 / 2 > PRODUCTS_PER_TASK:
            suffixes = suffixes.repartition(n_tasks, "basket_id", "start")
        item_type = views.schema["item"].dataType.simpleString()
        schema = f"one {item_type}, others ARRAY<{item_type}>, counts ARRAY<INT>"
        strips = suffixes.select("items").mapInArrow(partial_strips, schema)

        # Salt hot items across several tasks; their partial sums are merged in a final aggregation.
        products_per_view = F.lit(n_products / max(self._n_views, 1))
        hot_keys = HotKeys(
            views,
            ["item"],
            PRODUCTS_PER_TASK,
            products_per_view,
            max_load=self._n_views,
        )
        strips = hot_keys.attach(strips.withColumn("item", F.col("one")))
        strips = strips.withColumns(
            {
                "part": hot_keys.part_of(F.spark_partition_id()),
                "is_whole": F.col(hot_keys.COLUMN) == 1,
            }
        )
        strips = (
            strips.drop("item", hot_keys.COLUMN)
            .repartition(n_tasks, "one", "part")
            .drop("part")
        )

        def sum_and_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sums in sum_pair_strips(batches):
                is_final = sums["is_whole"].to_numpy(zero_copy_only=False)
                pairs = sums.drop_columns("is_whole")
                final_pairs = pairs.filter(
                    is_final & (pairs["support_count"].to_numpy() >= min_count)
                )
                yield (
                    pair_filter(final_pairs)
                    if pair_filter and len(final_pairs)
                    else final_pairs
                )
                yield pairs.filter(~is_final)

        pairs = strips.sortWithinPartitions("one").mapInArrow(
            sum_and_filter, f"one {item_type}, other {item_type}, support_count BIGINT"
        )
        counts = pairs.toDF("item_a", "item_b", "support_count")
        return (
            counts.groupBy("item_a", "item_b").agg(
                F.sum("support_count").alias("support_count")
            )
            if hot_keys
            else counts
        )

    def _add_baskets(self, counts: DataFrame, basket_ids: Sequence[Any]) -> DataFrame:
        views = self._views.filter(F.col("basket_id").isin(*basket_ids))
        views = views.withColumn(
            "bit",
            F.array_position(F.lit(list(basket_ids)), F.col("basket_id")).cast("int"),
        )
        bitmasks = SizedTable.of(
            views.groupBy("item").agg(
                F.expr("bit_or(shiftleft(1L, bit))").alias("marks")
            )
        )
        for side in ("a", "b"):
            side_bitmasks = bitmasks.select(
                f"item AS item_{side}", f"marks AS marks_{side}"
            )
            counts = lookup_join(counts, side_bitmasks, f"item_{side}", "left")
        return counts.selectExpr(
            "item_a",
            "item_b",
            "support_count + coalesce(bit_count(marks_a & marks_b), 0) AS support_count",
        )


def pair_counts(views: DataFrame, min_count: int = 1) -> DataFrame:
    """Return ``item_a, item_b, support_count`` for pairs that occur in at least ``min_count`` baskets.

    ``views`` must be distinct and cheap to scan several times.
    """
    return PairCounter(views).count(min_count)
