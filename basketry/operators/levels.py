"""One iteration of level-wise (Apriori) mining, from frequent k-itemsets to (k + 1)-itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import explode_baskets, filter_views_by_items, members
from basketry.operators.candidates import generate_candidates
from basketry.operators.counting import count_itemsets, reduce_baskets
from basketry.operators.pairs import pair_counts
from basketry.storage.scratch import stash

# Above this many frequent items, most pairs never co-occur, so enumerating them as candidates is wasteful.
MOST_PAIRED_ITEMS = 1_000


def count_first_level(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``itemset, k, support_count`` for every 1-itemset."""
    counts = (
        baskets.select(*by, F.explode("items").alias("item"))
        .groupBy(*by, "item")
        .count()
    )
    return counts.selectExpr(
        *by, "array(item) AS itemset", "1 AS k", "count AS support_count"
    )


def count_next_level(
    baskets: DataFrame,
    previous: DataFrame,
    k: int,
    n_previous: int,
    min_count: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``itemset, k, support_count`` for the k-itemsets whose (k - 1)-subsets are all in ``previous``.

    ``n_previous`` is the row count of ``previous``. Itemsets in fewer than ``min_count`` baskets may be omitted.
    """
    if k == 2 and not by and n_previous > MOST_PAIRED_ITEMS:
        pairs = pair_counts(
            filter_views_by_items(explode_baskets(baskets), members(previous)),
            min_count,
        )
        return pairs.selectExpr(
            "array(item_a, item_b) AS itemset", "2 AS k", "support_count"
        )
    return count_itemsets(
        baskets, generate_candidates(previous, prune=True, by=by, n_sets=n_previous), by
    )


def baskets_for_next_level(baskets: DataFrame, level: DataFrame, k: int) -> DataFrame:
    """Keep baskets that could contain a larger frequent itemset: those with over ``k`` items and an itemset in ``level``."""
    eligible_baskets = baskets.filter(F.size("items") > k)
    if k == 1:
        return eligible_baskets
    return stash(
        reduce_baskets(eligible_baskets, level.select("itemset").distinct()).drop("k")
    )
