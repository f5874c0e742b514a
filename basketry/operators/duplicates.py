"""Detect near-duplicate baskets, which inflate the support of rare itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import jaccard
from basketry.operators.joins import SizedTable, self_join_within_groups, lookup_join
from basketry.operators.partitioning import repartition_across_tasks
from basketry.storage.scratch import stash, stash_with_aggregates

# Typical similarity of unrelated large baskets, which share the most popular items.
_BACKGROUND_SIMILARITY = 0.25


def near_duplicate_baskets(
    baskets: DataFrame, min_similarity: float, miss_chance: float = 0.001
) -> DataFrame:
    """Return ``basket_a, basket_b, similarity`` for pairs with a Jaccard similarity of at least ``min_similarity``.

    Identical baskets are deduplicated before the search and are always reported. Others are compared only
    if they share a MinHash LSH bucket, which misses a true pair with probability at most ``miss_chance``.
    Reported similarities are exact. Skewed buckets are split across tasks, never truncated.
    """
    if not 0 < min_similarity < 1:
        raise ValueError(
            f"min_similarity must lie strictly between 0 and 1, not {min_similarity}"
        )
    hashed = baskets.filter(F.size("items") > 0).selectExpr(
        "basket_id", "items", "unhex(md5(to_json(items))) AS content"
    )
    hashed, n_baskets = stash_with_aggregates(hashed, F.count("*"))
    deduplicated = SizedTable.of(
        hashed.groupBy("content").agg(F.first("items").alias("items"))
    )

    buckets = stash(
        _assign_lsh_buckets(deduplicated.rows, n_baskets, min_similarity, miss_chance)
    )
    pairs = (
        self_join_within_groups(buckets, ["bucket"], "content")
        .select("low", "high")
        .distinct()
    )
    for side in ("low", "high"):
        pairs = lookup_join(
            pairs,
            deduplicated.select(f"content AS {side}", f"items AS {side}_items"),
            side,
        )
    n_shared = F.size(F.array_intersect("low_items", "high_items"))
    scored = pairs.withColumn(
        "similarity", jaccard(n_shared, F.size("low_items"), F.size("high_items"))
    )
    similar_pairs = stash(
        scored.filter(F.col("similarity") >= min_similarity).select(
            "low", "high", "similarity"
        )
    )

    # Baskets are the large side of both joins, so those with the same content hash stay distributed across tasks.
    low_joined = lookup_join(
        hashed.selectExpr("content AS low", "basket_id AS one"), similar_pairs, "low"
    )
    basket_pairs = lookup_join(
        hashed.selectExpr("content AS high", "basket_id AS other"), low_joined, "high"
    )
    near_duplicates = basket_pairs.selectExpr(
        "least(one, other) AS basket_a",
        "greatest(one, other) AS basket_b",
        "similarity",
    )
    return near_duplicates.union(
        self_join_within_groups(hashed, ["content"], "basket_id").selectExpr(
            "low", "high", "1D"
        )
    )


def _assign_lsh_buckets(
    baskets: DataFrame, n_baskets: int, min_similarity: float, miss_chance: float
) -> DataFrame:
    """Return ``content, bucket`` per LSH band. Band size grows with the basket count to keep false positives rare."""
    rows_per_band = max(
        4, math.ceil(math.log(max(n_baskets, 1), 1 / _BACKGROUND_SIMILARITY))
    )
    n_bands = math.ceil(
        math.log(miss_chance) / math.log1p(-(min_similarity**rows_per_band))
    )
    minhash_expr = f"array_min(transform(items, item -> xxhash64(band * {rows_per_band} + row, item)))"
    signature_expr = f"transform(sequence(1, {rows_per_band}), row -> {minhash_expr})"
    bands = repartition_across_tasks(baskets, "content").selectExpr(
        "*", f"explode(sequence(1, {n_bands})) AS band"
    )
    return bands.selectExpr("content", f"xxhash64({signature_expr}) AS bucket")
