"""Greedy selection of items and itemsets that summarize the baskets. Only selected rows are collected to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketry.functions.measures import share
from basketry.functions.sets import contains_all
from basketry.operators.baskets import (
    build_baskets_for_itemsets,
    build_baskets,
    distinct_views,
)
from basketry.operators.counting import ItemsetCounter
from basketry.operators.mining import frequent_itemsets
from basketry.session import create_small_df
from basketry.storage.scratch import checkpoint, stash, stash_with_aggregates

# An itemset is selected in the same pass as the best one only if its gain is at least this fraction of the best gain.
_MIN_GAIN_RATIO = 0.25


def covering_items(views: DataFrame, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` items to maximize the number of baskets containing at least one.

    Each step selects the item in the most uncovered baskets, with ties going to the lower item. Returns
    ``place, item, n_new, n_covered, coverage``.
    """
    uncovered, n_baskets = stash_with_aggregates(
        build_baskets(views).select("items"), F.count("*")
    )
    n_materialized = n_baskets
    n_covered = 0
    selected = []
    while len(selected) < limit and n_covered < n_baskets:
        if n_baskets - n_covered < n_materialized / 2:
            uncovered = stash(uncovered)
            n_materialized = n_baskets - n_covered
        gains = (
            uncovered.select(F.explode("items").alias("item")).groupBy("item").count()
        )
        item, n_new = gains.orderBy(F.desc("count"), "item").first()
        n_covered += n_new
        selected.append((len(selected) + 1, item, n_new, n_covered))
        uncovered = uncovered.filter(~F.array_contains("items", item))
    schema = f"place INT, item {views.schema['item'].dataType.simpleString()}, n_new BIGINT, n_covered BIGINT"
    return create_small_df(views.sparkSession, selected, schema).withColumn(
        "coverage", share("n_covered", n_baskets)
    )


def summary_itemsets(views: DataFrame, min_support: float, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` frequent itemsets that minimize the description length of the baskets.

    A basket is encoded by applying the itemsets in order: each one contained in the remaining items replaces
    them with a single symbol. An itemset's gain thus counts only uncovered items, which eliminates redundant
    variants of a selected itemset (based on Vreeken, van Leeuwen and Siebes, 2011). Disjoint itemsets don't
    affect each other's gain, so one pass over the baskets can select several.

    Returns ``place, itemset, k, n_baskets, n_saved, explained``. The last three are the number of baskets that use
    the itemset, the symbols saved net of its code table entry, and the cumulative fraction of views covered.
    """
    counter = ItemsetCounter(frequent_itemsets(views, min_support).filter("k > 1"))
    baskets = stash(
        build_baskets_for_itemsets(views, counter.sets).filter(F.size("items") > 1)
    )
    selected: list[Row] = []
    while len(selected) < limit:
        usage = counter.count(
            baskets.withColumn(
                "items", _uncovered_items([row.itemset for row in selected])
            )
        )
        gains = usage.withColumn(
            "n_saved", F.expr("(k - 1) * support_count - k")
        ).filter("n_saved > 0")
        newly_selected = list(
            islice(_select_disjoint_itemsets(checkpoint(gains)), limit - len(selected))
        )
        if not newly_selected:
            break
        selected += newly_selected

    n_explained = accumulate(row.k * row.support_count for row in selected)
    rows = [
        (rank, *row, n_views)
        for rank, (row, n_views) in enumerate(zip(selected, n_explained), 1)
    ]
    itemset_type = counter.sets.schema["itemset"].dataType.simpleString()
    schema = f"place INT, itemset {itemset_type}, k INT, n_baskets BIGINT, n_saved BIGINT, explained BIGINT"
    summary = create_small_df(views.sparkSession, rows, schema)
    return summary.withColumn(
        "explained", share("explained", distinct_views(views).count())
    )


def _select_disjoint_itemsets(gains: DataFrame) -> Iterator[Row]:
    """Yield mutually disjoint itemsets by descending gain, down to `_MIN_GAIN_RATIO` times the best gain."""
    while best := gains.orderBy(F.desc("n_saved"), "itemset").first():
        yield best
        is_disjoint = ~F.arrays_overlap("itemset", F.lit(best.itemset))
        gains = gains.filter(
            is_disjoint & (F.col("n_saved") >= _MIN_GAIN_RATIO * best.n_saved)
        )


def _uncovered_items(itemsets: list[list[Any]]) -> Column:
    """Return the basket items that remain uncovered after applying ``itemsets`` in order."""
    if not itemsets:
        return F.col("items")
    return F.aggregate(
        F.lit(itemsets),
        F.col("items"),
        lambda acc, itemset: F.when(
            contains_all(acc, itemset), F.array_except(acc, itemset)
        ).otherwise(acc),
    )
