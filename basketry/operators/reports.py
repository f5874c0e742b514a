"""Reports for sizing a mining run and choosing its support threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.baskets import (
    build_baskets_for_itemsets,
    union_views,
    item_counts,
)
from basketry.operators.candidates import generate_candidates
from basketry.operators.counting import ItemsetCounter
from basketry.operators.lattice import level_stats, rules_in_level
from basketry.operators.mining import frequent_itemsets
from basketry.storage.scratch import stash

_LEVEL_COUNTERS = ("n_candidates", "n_matches", "n_baskets", "n_itemsets")


def level_report(
    views: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Report the workload of a level-wise run without subset pruning, with one row per level ``k`` reached.

    Counting ``n_candidates`` candidates produces ``n_matches`` basket-candidate pairs across ``n_baskets``
    baskets; ``n_itemsets`` are frequent and yield ``n_rules`` rules. At level 1 every item is a candidate,
    but only baskets with a frequent item are retained. Rather than running each level in turn, this mines
    the frequent itemsets first and then counts the candidates of all levels together.
    """
    itemsets = frequent_itemsets(views, min_support)
    singletons = itemsets.filter("k = 1").select("itemset", "k")
    counter = ItemsetCounter(generate_candidates(itemsets).union(singletons))
    baskets = stash(build_baskets_for_itemsets(views, singletons))
    levels = itemsets.groupBy("k").agg(F.count("*").alias("n_itemsets"))
    metrics = union_views(
        levels,
        levels.filter("n_itemsets > 1").selectExpr("k + 1 AS k"),
        item_counts(views).selectExpr(
            "1 AS k", "count(*) AS n_candidates", "sum(support_count) AS n_matches"
        ),
        counter.sets.filter("k > 1").selectExpr("k", "1L AS n_candidates"),
        counter.count(baskets)
        .filter("k > 1")
        .selectExpr("k", "support_count AS n_matches"),
        counter.holders(baskets).selectExpr("k", "1L AS n_baskets"),
    )
    totals = metrics.groupBy("k").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _LEVEL_COUNTERS)
    )
    return totals.select("*", rules_in_level())


def threshold_sweep(views: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return `level_stats` per ``threshold_pct``, plus ``n_baskets`` containing an itemset of each level.

    Mines once at the lowest threshold and filters the result for the others.
    """
    itemsets = frequent_itemsets(views, min(percents) / 100)
    thresholds = F.explode(F.lit(sorted(set(percents))))
    frequent = itemsets.withColumn("threshold_pct", thresholds).filter(
        "support > threshold_pct / 100"
    )
    level_keys = ["threshold_pct", "k"]
    matched_baskets = ItemsetCounter(frequent, ["threshold_pct"]).holders(
        build_baskets_for_itemsets(views, itemsets.filter("k = 1"))
    )
    coverage = matched_baskets.groupBy(*level_keys).agg(F.count("*").alias("n_baskets"))
    return level_stats(frequent, ["threshold_pct"]).join(coverage, level_keys)
