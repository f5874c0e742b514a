"""Top-k itemset mining for given itemset sizes, without a minimum support threshold.

Itemsets are ranked by descending support count, then by their items. Appending a higher item never improves an
itemset's rank, which allows a best-first search: extend the best unexpanded itemsets until all remaining ones rank
below the top-k cutoff of every larger size. Because the ranking includes the items, ties are pruned as well,
and the subsets of a long basket are never fully enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets_for_itemsets, item_counts
from basketry.operators.counting import count_itemsets
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.ranking import top_per_group
from basketry.session import create_small_df
from basketry.storage.scratch import stash

# Per requested rank, the number of seed candidates and the number of itemsets of each size extended in the first pass.
_ITEMSETS_PER_RANK = 4


def top_itemsets(views: DataFrame, sizes: Sequence[int], limit: int) -> DataFrame:
    """Return the top ``limit`` itemsets of each size as ``k, place, itemset, support_count``. Ties go to lower items."""
    if not sizes or min(sizes) < 1 or limit < 1:
        raise ValueError("sizes and limit must be at least 1")
    rank_order, batch_size = [
        F.desc("support_count"),
        "itemset",
    ], _ITEMSETS_PER_RANK * limit
    discovered = stash(
        item_counts(views).selectExpr(
            "array(item) AS itemset", "1 AS k", "support_count", "true AS is_open"
        )
    )
    seeds = _build_seed_candidates(discovered.orderBy(*rank_order), sizes, batch_size)
    seeds = stash(count_itemsets(build_baskets_for_itemsets(views, seeds), seeds))
    baskets = None
    while True:
        candidates = (
            discovered.drop("is_open")
            .union(seeds)
            .filter(F.col("k").isin(*sizes))
            .distinct()
        )
        ranked = top_per_group(candidates, ["k"], rank_order, limit)
        cutoffs = dict.fromkeys(sizes) | {
            row.k: row for row in ranked.filter(F.col("place") == limit).collect()
        }
        min_count = min(row.support_count if row else 1 for row in cutoffs.values())
        discovered = discovered.filter(F.col("support_count") >= min_count)
        if baskets is None:
            baskets = stash(build_baskets_for_itemsets(views, discovered))

        expandable = (
            discovered.filter(_is_expandable(cutoffs, k)) for k in range(1, max(sizes))
        )
        batch = [
            itemsets.orderBy(*rank_order).limit(batch_size) for itemsets in expandable
        ]
        batch = SizedTable.of(
            reduce(DataFrame.union, batch, discovered.limit(0)).select("itemset")
        )
        if not batch.n_bytes:
            return ranked.select("k", "place", "itemset", "support_count")
        extensions = count_itemsets(
            baskets, _extend_itemsets(batch, discovered)
        ).withColumn("is_open", F.lit(True))
        flagged = lookup_join(
            discovered,
            batch.select("itemset", "true AS is_extended"),
            "itemset",
            "left",
        )
        discovered = stash(
            flagged.selectExpr(
                *seeds.columns, "is_open AND is_extended IS NULL AS is_open"
            ).union(extensions)
        )
        batch_size *= 2


def _build_seed_candidates(
    singletons: DataFrame, sizes: Sequence[int], n_itemsets: int
) -> DataFrame:
    """Build about ``n_itemsets`` itemsets of each size from the top items. Their counts set the initial cutoffs."""
    n_items = {
        size: next(n for n in count(size) if math.comb(n, size) >= n_itemsets)
        for size in sizes
    }
    items = [row.itemset[0] for row in singletons.take(max(n_items.values()))]
    rows = [
        (list(itemset),)
        for size, n in n_items.items()
        for itemset in combinations(sorted(items[:n]), size)
    ]
    return create_small_df(
        singletons.sparkSession,
        rows,
        singletons.select("itemset").schema.toNullable().toDDL(),
    )


def _is_expandable(cutoffs: dict[int, Row | None], k: int) -> Column:
    """Return a predicate for unexpanded itemsets of size ``k`` that rank above the cutoff of some larger size."""
    larger_cutoffs = [row for size, row in cutoffs.items() if size > k]
    is_open = F.col("is_open") & (F.col("k") == k)
    if None in larger_cutoffs:
        return is_open
    cutoff = max(larger_cutoffs, key=lambda row: (-row.support_count, row.itemset))
    wins_tie = (F.col("support_count") == cutoff.support_count) & (
        F.col("itemset") < F.lit(cutoff.itemset)
    )
    return is_open & ((F.col("support_count") > cutoff.support_count) | wins_tie)


def _extend_itemsets(batch: SizedTable, discovered: DataFrame) -> DataFrame:
    """Generate candidates by joining ``batch`` to discovered itemsets with the same prefix and a higher last item."""
    prefix_expr = "slice(itemset, 1, size(itemset) - 1) AS stem"
    last_item_expr = "element_at(itemset, -1)"
    siblings = lookup_join(
        discovered.selectExpr(prefix_expr, f"{last_item_expr} AS added"),
        batch.rows.selectExpr(prefix_expr, "itemset"),
        "stem",
    )
    return siblings.filter(f"added > {last_item_expr}").selectExpr(
        "array_append(itemset, added) AS itemset"
    )
