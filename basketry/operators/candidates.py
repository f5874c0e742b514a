"""Apriori candidate generation: build candidate k-itemsets from frequent (k - 1)-itemsets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.sets import canonical_set, without_item
from basketry.operators.joins import self_join_within_groups


def canonicalize(df: DataFrame, column: str = "itemset") -> DataFrame:
    """Convert the sets in ``column`` to canonical form so that equal sets compare equal."""
    return df.withColumn(column, canonical_set(column))


def distinct_itemsets(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate itemsets, ignoring item order and repeated items, and return ``itemset, k, n_copies``."""
    counts = (
        canonicalize(df).groupBy(*by, "itemset").agg(F.count("*").alias("n_copies"))
    )
    return counts.select(*by, "itemset", F.size("itemset").alias("k"), "n_copies")


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per item, adding the item as ``left_out`` and the rest as ``subset``."""
    exploded = itemsets.withColumn("left_out", F.explode("itemset"))
    return exploded.withColumn("subset", without_item("itemset", F.col("left_out")))


def generate_candidates(
    itemsets: DataFrame,
    *,
    prune: bool = False,
    by: Sequence[str] = (),
    n_sets: float = math.inf,
) -> DataFrame:
    """Return ``itemset, k`` for every union of two itemsets of size ``k - 1`` that has exactly ``k`` items.

    Two itemsets qualify exactly when they are equal after removing one item from each, so they are
    equi-joined on that subset, and the input may mix itemset sizes. With ``prune``, a candidate is kept
    only if all ``k`` of its subsets are in ``itemsets``. Pruning needs no extra join, since each pair of
    subsets generates the candidate once. ``itemsets`` must be distinct and is scanned several times;
    passing its row count as ``n_sets`` can save one scan.
    """
    subsets = leave_one_out(itemsets.select(*by, "itemset"))
    pairs = self_join_within_groups(subsets, [*by, "subset"], "left_out", n_sets)
    unions = pairs.select(
        *by, F.concat("subset", F.array("low", "high")).alias("itemset")
    )
    candidates = distinct_itemsets(unions, by)
    if prune:
        candidates = candidates.filter("n_copies * 2 = k * (k - 1)")
    return candidates.drop("n_copies")
