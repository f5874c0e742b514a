"""Exact frequent itemset mining.

The default method is the SON algorithm (Savasere, Omiecinski and Navathe, VLDB 1995). Baskets are partitioned
into shards of bounded size, each shard emits its locally frequent itemsets, and Spark sums the local counts.
An itemset that some shards did not report, but that may still be frequent, is recounted over all baskets.
The number of passes is therefore independent of the largest itemset size, and baskets are never shuffled
by item, so popular items cause no skew.

Mining falls back to level-wise Apriori (Agrawal and Srikant, VLDB 1994) when the threshold is too low for a shard
to distinguish frequent from rare itemsets, or when a shard exceeds its itemset limit. Counting candidates
is then cheaper than searching. It is also robust to duplicates of one large basket that fall just short
of the threshold, which make every subset of that basket locally frequent in a shard.

Both methods return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import (
    DEFAULT_MIN_SUPPORT,
    check_max_size,
    check_min_support,
    share,
)
from basketry.kernels.search import find_frequent_itemsets, limit_to_budget
from basketry.operators.counting import count_itemsets
from basketry.operators.levels import (
    baskets_for_next_level,
    count_first_level,
    count_next_level,
)
from basketry.operators.shards import ShardPlan
from basketry.session import first_value
from basketry.storage.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    stash,
    stash_with_aggregates,
)

# Mining this many itemsets in a shard costs about as much as reading the shard's baskets.
SETS_PER_SHARD = 200_000


def frequent_itemsets(
    views: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    *,
    max_size: int | None = None,
    min_count: int = 1,
    by: Sequence[str] = (),
    method: Literal["auto", "levels"] = "auto",
) -> DataFrame:
    """Find every itemset whose support is strictly above ``min_support``.

    Args:
        views: ``basket_id, item`` and the ``by`` columns. Rows with a null in any of them are ignored.
            The input is scanned three times, so `stash` it first if it is expensive to compute.
        min_support: Exclusive support threshold, as a fraction of all baskets, including those with no frequent item.
        max_size: Maximum number of items per itemset, or None for no limit.
        min_count: Minimum number of baskets that must contain an itemset, regardless of its support.
        by: Grouping columns. Support is computed against each group's own basket count.
        method: ``"levels"`` forces level-wise mining.

    Returns:
        A materialized DataFrame with the ``by`` columns and ``itemset, k, support_count, n_baskets, support``.
    """
    check_min_support(min_support)
    check_max_size(max_size)
    if method not in ("auto", "levels"):
        raise ValueError(f"method must be 'auto' or 'levels', not {method!r}")

    plan = ShardPlan(
        views.select(*by, "basket_id", "item").dropna(), min_support, min_count, by
    )
    if method == "levels" or plan.is_sparse:
        itemsets = _mine_by_level(plan, stash(plan.baskets()), max_size)
    else:
        itemsets = _mine_in_shards(plan, max_size)
    counts = itemsets.select(*by, "itemset", "k", "support_count", "n_baskets")
    return counts.withColumn("support", share("support_count", "n_baskets"))


def approx_frequent_itemsets(
    views: DataFrame, min_support: float, max_error: float, max_size: int | None = None
) -> DataFrame:
    """Return approximate ``itemset, k, support_count`` by mining each shard once and discarding locally rare itemsets.

    Each count is underestimated by at most ``max_error`` times the number of baskets. The result includes every
    frequent itemset, and none whose support is more than ``max_error`` below the threshold.
    """
    check_max_size(max_size)
    if not 0 <= max_error <= min_support <= 1:
        raise ValueError(
            "max_error must lie between 0 and min_support, and that must be a share"
        )
    plan = ShardPlan(
        views.select("basket_id", "item").dropna(), min_support, max_error=max_error
    )
    counts = plan.tally(
        plan.baskets(),
        lambda items, threshold: find_frequent_itemsets(items, threshold, max_size),
    )
    return counts.filter("support_count + unreported >= min_count").select(
        "itemset", "k", "support_count"
    )


def get_mined_basket_count(itemsets: DataFrame) -> int:
    """Return the number of baskets that a single group's itemsets were mined from, or 0 if there are no itemsets."""
    return first_value(itemsets, "n_baskets")


def _mine_in_shards(plan: ShardPlan, max_size: int | None) -> DataFrame:
    # A single shard's counts are exact. With several shards, a recount or the level-wise fallback may reuse the baskets.
    baskets, budget = (
        (stash(plan.baskets()), SETS_PER_SHARD)
        if plan.n_shards > 1
        else (plan.baskets(), math.inf)
    )
    counts = plan.tally(
        baskets,
        lambda items, threshold: limit_to_budget(
            find_frequent_itemsets(items, threshold, max_size), budget
        ),
    )
    over_budget = F.col("k") == 0
    needs_recount = F.col("unreported") > 0
    candidates = counts.filter(
        F.expr("support_count + unreported >= min_count") | over_budget
    )
    candidates, any_over_budget, n_to_recount = checkpoint_with_aggregates(
        candidates, F.bool_or(over_budget), F.count_if(needs_recount)
    )
    if any_over_budget:
        return _mine_by_level(plan, baskets, max_size)
    if not n_to_recount:
        return candidates
    recounted = _filter_by_min_count(
        count_itemsets(baskets, candidates.filter(needs_recount), plan.by), plan
    )
    return checkpoint(
        recounted.unionByName(
            candidates.filter(~needs_recount).select(*recounted.columns)
        )
    )


def _mine_by_level(
    plan: ShardPlan, baskets: DataFrame, max_size: int | None
) -> DataFrame:
    counts = count_first_level(baskets, plan.by)
    levels = []
    for k in count(1):
        level, n_itemsets = stash_with_aggregates(
            _filter_by_min_count(counts, plan), F.count("*")
        )
        levels.append(level)
        # A (k + 1)-itemset has k + 1 subsets of size k, and all of them must be frequent.
        if n_itemsets <= k or k == max_size:
            return reduce(DataFrame.unionByName, levels)
        baskets = baskets_for_next_level(baskets, level, k)
        counts = count_next_level(
            baskets, level, k + 1, n_itemsets, plan.least_count, plan.by
        )


def _filter_by_min_count(counts: DataFrame, plan: ShardPlan) -> DataFrame:
    return plan.attach(counts, "n_baskets", "min_count").filter(
        "support_count >= min_count"
    )
