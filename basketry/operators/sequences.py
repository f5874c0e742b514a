"""Sequential pattern mining based on each item's first occurrence in a basket."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.baskets import (
    filter_frequent,
    filter_views_by_items,
    members,
    with_support,
)
from basketry.operators.containment import SetIndex
from basketry.operators.mining import frequent_itemsets, get_mined_basket_count
from basketry.operators.partitioning import repartition_across_tasks
from basketry.storage.scratch import stash, stash_with_aggregates


def frequent_sequences(
    views: DataFrame, time_column: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return ``sequence, k, support_count, n_baskets, support`` for frequent sequences of two or more distinct items.

    An item's time in a basket is its earliest ``time_column`` value. A basket supports a sequence
    if these times strictly increase along it; other items may occur in between. Mining is level-wise
    (Srikant and Agrawal, EDBT 1996), starting from both orderings of each frequent pair.
    """
    views = views.select("basket_id", "item", time_column).dropna()
    pairs = frequent_itemsets(views, min_support, max_size=2).filter("k = 2")
    n_baskets = get_mined_basket_count(pairs)
    first_views = (
        filter_views_by_items(views, members(pairs))
        .groupBy("basket_id", "item")
        .agg(F.min(time_column).alias("time"))
    )
    timelines = stash(build_timelines(first_views))

    candidates = pairs.selectExpr(
        "explode(array(itemset, reverse(itemset))) AS sequence"
    )
    levels = []
    for k in count(2):
        order_condition = " AND ".join(
            f"times[sequence[{index - 1}]] < times[sequence[{index}]]"
            for index in range(1, k)
        )
        matches = (
            SetIndex(candidates, "sequence").match(timelines).filter(order_condition)
        )
        counts = matches.groupBy("sequence").agg(
            F.lit(k).alias("k"), F.count("*").alias("support_count")
        )
        level, n_sequences = stash_with_aggregates(
            filter_frequent(with_support(counts, n_baskets), min_support), F.count("*")
        )
        levels.append(level)
        if n_sequences <= k:
            return reduce(DataFrame.union, levels)
        candidates = _generate_candidates(level, k)


def build_timelines(first_views: DataFrame) -> DataFrame:
    """Aggregate one ``basket_id, item, time`` row per item into ``basket_id, items, times``, a map keyed by item."""
    by_basket = repartition_across_tasks(first_views, "basket_id").groupBy("basket_id")
    timelines = by_basket.agg(
        F.map_from_entries(F.collect_list(F.struct("item", "time"))).alias("times")
    )
    return timelines.select("basket_id", F.map_keys("times").alias("items"), "times")


def _generate_candidates(level: DataFrame, k: int) -> DataFrame:
    """Generate sequences of ``k + 1`` items that are frequent when any one of the first, second or last is removed."""
    prefixes = level.selectExpr(
        "sequence AS head", f"slice(sequence, 2, {k - 1}) AS overlap"
    )
    suffixes = level.selectExpr(
        f"slice(sequence, 1, {k - 1}) AS overlap", f"sequence[{k - 1}] AS last"
    )
    candidates = prefixes.join(suffixes, "overlap").selectExpr(
        "array_append(head, last) AS longer"
    )
    without_second = candidates.withColumn(
        "sequence", F.expr(f"array_prepend(slice(longer, 3, {k - 1}), longer[0])")
    )
    return without_second.join(level, "sequence", "left_semi").selectExpr(
        "longer AS sequence"
    )
