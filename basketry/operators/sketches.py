"""Approximations with known error bounds, for previews and for queries that run too often to rescan the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.baskets import distinct_views, filter_views_by_items, members
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.mining import frequent_itemsets
from basketry.operators.partitioning import repartition_across_tasks
from basketry.storage.scratch import checkpoint_with_aggregates

# HyperLogLog and theta sketches both use 2^14 slots, for a relative standard error of about 0.8%.
SKETCH_BITS = 14

_QUANTILE_ACCURACY = 20_000
_HASH_RANGE = 1 << 48


def sampled_itemsets(
    views: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    max_error: float = 0.02,
    failure_probability: float = 1e-7,
) -> DataFrame:
    """Run `frequent_itemsets` on a sample of whole baskets, or on all baskets if the input is small.

    The sample size comes from Hoeffding's bound and is independent of the input size: a given itemset's support is
    off by more than ``max_error`` with probability at most ``failure_probability``. Baskets are sampled by a hash
    of their ID, so the rest are filtered out at the scan and task retries select the same sample.
    """
    sample_size = math.log(2 / failure_probability) / (2 * max_error**2)
    n_baskets = views.agg(F.approx_count_distinct("basket_id")).first()[0]
    if n_baskets > sample_size:
        basket_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "basket_id"), 16)
        views = views.filter(
            basket_hash < math.ceil(sample_size / n_baskets * _HASH_RANGE)
        )
    return frequent_itemsets(views, min_support)


def audience_sketches(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``item, sketch`` with a mergeable HyperLogLog sketch of each item's baskets (at most 16 KB)."""
    return views.groupBy("item", *by).agg(
        F.hll_sketch_agg("basket_id", SKETCH_BITS).alias("sketch")
    )


def estimate_audiences(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge `audience_sketches` per item and ``by`` columns, returning distinct basket counts as ``item, estimate``."""
    return sketches.groupBy("item", *by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )


def overlap_sketches(views: DataFrame) -> DataFrame:
    """Return ``item, sketch`` with a theta sketch of each item's baskets (at most 256 KB) that supports intersection."""
    return views.groupBy("item").agg(
        F.theta_sketch_agg("basket_id", SKETCH_BITS).alias("sketch")
    )


def estimate_support(sketches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add an ``estimate`` of each itemset's support count, using only the output of `overlap_sketches`.

    The error is relative to the basket count of the itemset's most frequent item. Itemsets with an unknown item get 0.
    Sketches are intersected one item at a time, so a row never holds more than two of them.
    """
    result, max_size = checkpoint_with_aggregates(
        repartition_across_tasks(itemsets, "itemset"), F.max(F.size("itemset"))
    )
    item_sketches = SizedTable.of(filter_views_by_items(sketches, members(result)))
    for position in range(max_size or 1):
        result = lookup_join(
            result.withColumn("item", F.get("itemset", position)),
            item_sketches,
            "item",
            "left",
        )
        intersection_expr = (
            "if(item IS NULL, shared, theta_intersection(shared, sketch))"
            if position
            else "sketch"
        )
        result = result.selectExpr(*itemsets.columns, f"{intersection_expr} AS shared")
    return result.selectExpr(
        *itemsets.columns, "coalesce(theta_sketch_estimate(shared), 0) AS estimate"
    )


def size_quantiles(views: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Return approximate quantiles of ``basket_size`` and ``audience_size`` as ``measure, per_mille, est_size``.

    The rank error is well below one per mille, and 1000 returns the exact maximum.
    """
    unique_views = distinct_views(views)
    sizes = (
        unique_views.groupBy("basket_id")
        .count()
        .selectExpr("'basket_size' AS measure", "count")
    )
    sizes = sizes.union(
        unique_views.groupBy("item").count().selectExpr("'audience_size'", "count")
    )
    quantiles = sizes.groupBy("measure").agg(
        F.percentile_approx(
            "count", [per_mille / 1000 for per_mille in per_milles], _QUANTILE_ACCURACY
        ).alias("sizes"),
        F.max("count").alias("largest"),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(per_milles))).alias("position", "per_mille")
    )
    return exploded.selectExpr(
        "measure",
        "per_mille",
        "if(per_mille = 1000, largest, sizes[position]) AS est_size",
    )
