"""Partition baskets into shards, mine each shard locally and aggregate the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import min_support_count
from basketry.kernels.search import ItemsetBatch
from basketry.operators.baskets import build_baskets
from basketry.operators.joins import SizedTable, lookup_join, total_bytes
from basketry.operators.partitioning import deal, get_task_slots
from basketry.storage.scratch import checkpoint_with_aggregates

# Per-shard limits on the number of views and on the worst-case bitmap size.
VIEWS_PER_SHARD = 4_000_000
BITS_PER_SHARD = 1 << 31

# Expected per-shard support count of a barely frequent itemset. Shards are added for parallelism only while it stays
# at or above COMFORTABLE_SHARE. Below LEAST_SHARE, sampling noise would make too many itemsets locally frequent.
COMFORTABLE_SHARE = 150
LEAST_SHARE = 30

# Takes one shard's item lists and its local minimum count; yields batches of itemsets with their local counts.
SearchFunction = Callable[[pa.Array, int], Iterator[ItemsetBatch]]

_PLAN_COLUMNS = ("n_baskets", "min_count", "n_shards", "floor")


class ShardPlan:
    """Sharding parameters for mining each ``by`` group of the views. Building the plan scans the views once.

    Each group has four parameters: ``n_baskets``; ``min_count``, the support count a frequent itemset
    needs; ``n_shards``; and ``floor``, the minimum local count at which a shard reports an itemset. ``floor`` is
    below ``min_count / n_shards``, so a frequent itemset is always reported by at least one shard, with enough
    margin that it is almost always reported by all. If ``max_error`` is given, ``floor`` is instead the highest
    value that keeps any itemset's unreported count within that fraction of all baskets.
    """

    def __init__(
        self,
        views: DataFrame,
        min_support: float,
        min_count: int = 1,
        by: Sequence[str] = (),
        max_error: float | None = None,
    ):
        self.by = list(by)
        self._views = views
        threshold = F.greatest(
            min_support_count(F.col("n_baskets"), min_support), F.lit(min_count)
        )
        basket_sizes = views.groupBy(*by, "basket_id").count()
        plan = (
            basket_sizes.groupBy(*by)
            .agg(
                F.count("*").alias("n_baskets"),
                F.expr("coalesce(sum(count), 0) AS n_views"),
            )
            .withColumn("min_count", threshold)
            .withColumn("most_items", F.expr("n_views DIV min_count"))
            .withColumn("n_shards", _shard_count(get_task_slots(views.sparkSession)))
            .withColumn(
                "floor",
                _safe_min_count() if max_error is None else _lossy_min_count(max_error),
            )
            .withColumn(
                "is_sparse",
                F.expr(f"n_shards > 1 AND min_count < {LEAST_SHARE} * n_shards"),
            )
        )
        if by:
            aggregates = (
                F.sum("n_shards"),
                F.sum("most_items"),
                F.min("min_count"),
                F.bool_or("is_sparse"),
            )
            plan, n_bytes, *summary = checkpoint_with_aggregates(
                plan, total_bytes(plan), *aggregates
            )
            self._table = SizedTable(plan, n_bytes)
        else:
            self._row = plan.first()
            summary = [
                self._row[name]
                for name in ("n_shards", "most_items", "min_count", "is_sparse")
            ]
        self.n_shards, self._most_items, self.least_count, self.is_sparse = (
            value or 0 for value in summary
        )

    def attach(self, df: DataFrame, *names: str) -> DataFrame:
        """Add the named plan columns (all four by default) for each row's group."""
        names = names or _PLAN_COLUMNS
        if self.by:
            return lookup_join(df, self._table.select(*self.by, *names), self.by)
        return df.selectExpr("*", *(f"{self._row[name]}L AS {name}" for name in names))

    def baskets(self) -> DataFrame:
        """Build baskets containing only the items that have enough views to be frequent.

        Counting views rather than distinct baskets avoids a large shuffle and never drops a frequent
        item. At most ``views / min_count`` items pass the filter, which also bounds basket length.
        """
        keys = [*self.by, "item"]
        counts = self.attach(self._views.groupBy(*keys).count(), "min_count")
        candidate_items = SizedTable.of(
            counts.filter("count >= min_count").select(*keys), self._most_items
        )
        return build_baskets(
            lookup_join(self._views, candidate_items, keys, "left_semi"), self.by
        )

    def tally(self, baskets: DataFrame, search: SearchFunction) -> DataFrame:
        """Return every itemset reported by any shard, with the plan columns and bounds on its support count.

        ``support_count`` is the sum of the reported counts. ``unreported`` is an upper bound on the count in
        shards that did not report the itemset, so ``support_count`` is exact when it is 0.
        """
        by = self.by

        def search_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            local_min_count, *group_values, _shard, _task = key
            items = pa.concat_arrays([batch["items"] for batch in batches])
            for itemsets, counts in search(items, local_min_count.as_py()):
                group_columns = [
                    pa.repeat(value, len(itemsets)) for value in group_values
                ]
                yield pa.record_batch(
                    [*group_columns, itemsets, counts], names=[*by, "items", "count"]
                )

        shard_expr = "pmod(xxhash64(basket_id), n_shards) AS shard"
        sharded = self.attach(baskets, "n_shards", "floor").selectExpr(
            shard_expr, "floor", *by, "items"
        )
        # Offset by a hash of the group key so that the groups' first shards don't all land in the same partition.
        partition_index = F.col("shard") + F.hash(*by) if by else F.col("shard")
        schema = sharded.selectExpr(*by, "items", "0L AS count").schema.toNullable()
        local_counts = deal(
            sharded, partition_index, "floor", *by, "shard"
        ).applyInArrow(search_shard, schema)
        totals = local_counts.groupBy(*by, F.sort_array("items").alias("itemset")).agg(
            F.sum("count").alias("support_count"), F.count("*").alias("n_reports")
        )
        unreported_expr = "(n_shards - n_reports) * (floor - 1) AS unreported"
        return self.attach(totals).selectExpr(
            "*", "size(itemset) AS k", unreported_expr
        )


def _shard_count(task_slots: int) -> Column:
    return F.expr(f"""greatest(
            1,
            least({task_slots}, min_count DIV {COMFORTABLE_SHARE}),
            ceil(n_views / {VIEWS_PER_SHARD}),
            ceil(double(most_items) * n_baskets / {BITS_PER_SHARD}))""")


def _lossy_min_count(max_error: float) -> Column:
    return F.floor(F.col("n_baskets") * max_error / F.col("n_shards")) + 1


def _safe_min_count() -> Column:
    """Return the local minimum count, allowing for the largest likely shortfall in the binomial per-shard counts.

    The probability of a larger shortfall in any shard is below 1%, and decreases as a second pass gets more expensive.
    """
    expected_count = "(min_count / n_shards)"
    margin = f"sqrt(2 * ln(greatest(100 * n_shards, min_count)) * {expected_count} * (1 - 1 / n_shards))"
    return F.expr(f"ceil({expected_count} - least({margin}, {expected_count} / 3))")
