"""High-utility itemset mining: find itemsets with a large share of total utility, even if their support is low.

Utility is not anti-monotone, so it cannot prune the search. However, basket lengths bound the size of a high-utility
itemset, which implies a minimum support count. Itemsets are mined at that count, then their exact utility is computed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import check_min_support, share
from basketry.operators.baskets import build_baskets_for_itemsets, filter_views_by_items
from basketry.operators.counting import count_itemsets
from basketry.operators.mining import frequent_itemsets
from basketry.storage.scratch import checkpoint, stash_with_aggregates

# Another pass to tighten the bounds is only worthwhile while the minimum count grows by at least this factor.
_MIN_BOUND_GROWTH_FACTOR = 1.1


def high_utility_itemsets(
    views: DataFrame, min_share: float, min_count: int = 1
) -> DataFrame:
    """Return ``itemset, k, support_count, utility, share`` for itemsets with a share strictly above ``min_share``.

    ``views`` must be deduplicated and have a non-negative integer ``utility``. An itemset's utility is the sum of its
    items' utilities over the baskets containing the whole itemset. It must occur in at least ``min_count`` baskets.
    """
    check_min_support(min_share)
    views, total_utility, max_utility = stash_with_aggregates(
        views.select("basket_id", "item", "utility"), F.sum("utility"), F.max("utility")
    )
    total_utility = total_utility or 0
    max_utility = max_utility or 1
    min_views = min_share * total_utility / max_utility
    count_threshold, max_size = _compute_search_bounds(
        views, min_views, max(min_count, 1)
    )
    itemsets = frequent_itemsets(views, 0, min_count=count_threshold, max_size=max_size)
    with_utility = _add_utility(
        views,
        itemsets.filter(F.col("support_count") * F.col("k") >= math.floor(min_views)),
        max_utility,
    )
    return with_utility.withColumn("share", share("utility", total_utility)).filter(
        F.col("share") > min_share
    )


def _compute_search_bounds(
    views: DataFrame, min_views: float, min_count: int
) -> tuple[int, int]:
    """Return the minimum support count and maximum size of an itemset that covers ``min_views`` views.

    The bounds are tightened iteratively: pruning items below the count shortens the baskets, which raises the count.
    """
    item_counts = checkpoint(views.groupBy("item").count())
    while True:
        frequent_views = filter_views_by_items(
            views, item_counts.filter(F.col("count") >= min_count)
        )
        length_histogram = (
            frequent_views.groupBy("basket_id")
            .agg(F.count("*").alias("length"))
            .groupBy("length")
            .count()
        )
        cumulative_baskets, max_size = 0, 1
        for length, n_baskets in sorted(length_histogram.collect(), reverse=True):
            cumulative_baskets += n_baskets
            if (
                cumulative_baskets >= min_count
                and cumulative_baskets * length >= min_views
            ):
                max_size = length
                break
        new_min_count = max(min_count, math.floor(min_views / max_size))
        if new_min_count < _MIN_BOUND_GROWTH_FACTOR * min_count:
            return new_min_count, max_size
        min_count = new_min_count


def _add_utility(views: DataFrame, itemsets: DataFrame, max_utility: int) -> DataFrame:
    """Add each itemset's ``utility`` by counting, per item and bit, the supporting baskets with that utility bit set."""
    explode_bits_expr = f"explode(sequence(0, {max_utility.bit_length() - 1})) AS bit"
    set_bits = views.selectExpr("*", explode_bits_expr).filter(
        "getbit(utility, bit) = 1"
    )
    tokens = views.selectExpr("basket_id", "concat(':', item) AS item")
    tokens = tokens.union(set_bits.selectExpr("basket_id", "concat(bit, ':', item)"))
    candidates = itemsets.selectExpr(
        "itemset AS members", "k", "support_count", "explode(itemset) AS item"
    )
    bit_itemset_expr = "array_append(transform(members, member -> concat(':', member)), concat(bit, ':', item)) AS itemset"
    candidates = candidates.selectExpr("*", explode_bits_expr).selectExpr(
        "*", bit_itemset_expr
    )
    counts = count_itemsets(
        build_baskets_for_itemsets(tokens, candidates), candidates
    ).selectExpr("itemset", "support_count AS n_with_bit")
    grouped = candidates.join(counts, "itemset").groupBy(
        F.col("members").alias("itemset"), "k", "support_count"
    )
    return grouped.agg(F.expr("sum(shiftleft(n_with_bit, bit)) AS utility"))
