"""Item-to-item similarity and association rules based on co-occurrence counts, including for rare items."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, share
from basketry.kernels.products import top_k_mask
from basketry.operators.baskets import count_baskets, distinct_views
from basketry.operators.graphs import connected_components
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.pairs import PairCounter, PairFilter, pair_counts
from basketry.operators.partitioning import repartition_by_row_count
from basketry.operators.ranking import top_per_group
from basketry.storage.scratch import stash

# Computes a score from the co-occurrence count and the two items' basket counts, as columns or arrays of doubles.
# It must be symmetric in the two items, increasing in the first argument and decreasing in the other two.
SimilarityFunction = Callable[[Any, Any, Any], Any]


class Audiences:
    """Materialized, deduplicated views and the basket count of each item."""

    def __init__(self, views: DataFrame):
        views = views.select("basket_id", "item")
        self.views = stash(
            distinct_views(
                repartition_by_row_count(views, views.count(), "basket_id", "item")
            )
        )
        self.sizes = SizedTable.of(
            self.views.groupBy("item").agg(F.count("*").alias("n"))
        )

    def with_sizes(self, pairs: DataFrame) -> DataFrame:
        """Join item counts to the output of `pair_counts`, returning ``item_a, item_b, n_a, n_b, n_both``."""
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs,
                self.sizes.select(f"item AS item_{side}", f"n AS n_{side}"),
                f"item_{side}",
            )
        return pairs.selectExpr(
            "item_a", "item_b", "n_a", "n_b", "support_count AS n_both"
        )

    def nearest(
        self, similarity: SimilarityFunction, limit: int, min_shared: int = 1
    ) -> DataFrame:
        """Return each item's ``limit`` nearest neighbors as ``item, other, n_both, similarity, place``.

        Ties go to the lower item. The result is exact among pairs that share at least ``min_shared`` baskets.
        """
        counter = PairCounter(self.views)
        longest = counter.longest_baskets(1)
        pairs = counter.count(
            min_shared,
            longest,
            self._sieve(similarity, limit, min_shared, list(longest)),
        )
        if longest and min_shared == 1:
            pairs = pairs.union(self._best_pairs_within(*longest, limit))
            pairs = pairs.groupBy("item_a", "item_b").agg(
                F.max("support_count").alias("support_count")
            )
        score = similarity(
            *(F.col(name).cast("double") for name in ("n_both", "n_item", "n_other"))
        )
        scored = symmetrize_pairs(self.with_sizes(pairs)).select(
            "item", "other", "n_both", score.alias("similarity")
        )
        return top_per_group(scored, ["item"], [F.desc("similarity"), "other"], limit)

    def _sieve(
        self,
        similarity: SimilarityFunction,
        limit: int,
        min_shared: int,
        excluded_ids: list[Any],
    ) -> PairFilter | None:
        """Build a per-tile top-k pair filter, or return None if the item counts are too large to broadcast."""
        if not self.sizes.fits_broadcast:
            return None
        excluded_items = self.views.filter(
            F.col("basket_id").isin(excluded_ids)
        ).selectExpr("item", "1 AS is_set_aside")
        item_stats = self.sizes.rows.join(excluded_items, "item", "left").fillna(
            0, ["is_set_aside"]
        )
        broadcast_stats = self.views.sparkSession.sparkContext.broadcast(
            item_stats.toArrow().combine_chunks()
        )

        def filter_top_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
            items, sizes, in_excluded_basket = broadcast_stats.value.columns
            sizes = sizes.to_numpy().astype(float)
            in_excluded_basket = in_excluded_basket.to_numpy()
            left_idx, right_idx = (
                pc.index_in(batch[side], value_set=items).to_numpy()
                for side in ("one", "other")
            )
            n_both = (
                batch["support_count"].to_numpy()
                + in_excluded_basket[left_idx] * in_excluded_basket[right_idx]
            )
            scores = similarity(
                n_both.astype(float), sizes[left_idx], sizes[right_idx]
            ) * (n_both >= min_shared)
            return batch.filter(
                top_k_mask(left_idx, scores, limit)
                | top_k_mask(right_idx, scores, limit)
            )

        return filter_top_pairs

    def _best_pairs_within(self, basket_id: Any, limit: int) -> DataFrame:
        """Return the pairs in one very long basket that could reach the top k without occurring in any other basket.

        These pairs all have a co-occurrence count of one, so less frequent neighbors score higher. Each item
        therefore only needs to be paired with the basket's least frequent items, which may include the item itself.
        """
        basket_items = lookup_join(
            self.views.filter(F.col("basket_id") == basket_id), self.sizes, "item"
        )
        rarest_items = [
            row.item for row in basket_items.orderBy("n", "item").take(limit + 1)
        ]
        pairs = basket_items.withColumn("other", F.explode(F.lit(rarest_items))).filter(
            "item != other"
        )
        return pairs.selectExpr("least(item, other)", "greatest(item, other)", "1L")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair from `Audiences.with_sizes` in both directions as ``item, other, n_item, n_other, n_both``."""
    return pairs.selectExpr(
        "stack(2, item_a, item_b, n_a, n_b, item_b, item_a, n_b, n_a) AS (item, other, n_item, n_other)",
        "n_both",
    )


def similar_items(views: DataFrame, limit: int) -> DataFrame:
    """Run `Audiences.nearest` with Jaccard similarity: baskets with both items divided by baskets with either."""
    return Audiences(views).nearest(
        lambda n_both, n_item, n_other: n_both / (n_item + n_other - n_both), limit
    )


def long_tail_rules(
    views: DataFrame,
    min_count: int,
    min_confidence: float,
    max_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Return strong rules between two infrequent items as ``antecedent, consequent, n_both, confidence, lift``."""
    audiences = Audiences(views)
    n_baskets = count_baskets(audiences.views)
    is_rare = (F.col("n") >= min_count) & (share("n", n_baskets) <= max_support)
    pairs = pair_counts(
        lookup_join(audiences.views, audiences.sizes, "item").filter(is_rare), min_count
    )
    return (
        symmetrize_pairs(audiences.with_sizes(pairs))
        .withColumn("confidence", share("n_both", "n_item"))
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("lift", share("confidence", share("n_other", n_baskets)))
        .selectExpr(
            "item AS antecedent", "other AS consequent", "n_both", "confidence", "lift"
        )
    )


def item_families(
    views: DataFrame, min_count: int, min_similarity: Fraction
) -> DataFrame:
    """Return the connected components of the item similarity graph as ``item, family_id, family_size``.

    Two items have an edge if they share at least ``min_count`` baskets and their Jaccard similarity is at
    least ``min_similarity``, compared exactly. ``family_id`` is the lowest item in the component.
    """
    audiences = Audiences(views)
    is_similar = f"n_both * {min_similarity.denominator} >= (n_a + n_b - n_both) * {min_similarity.numerator}"
    edges = audiences.with_sizes(pair_counts(audiences.views, min_count)).filter(
        is_similar
    )
    components = connected_components(
        edges.selectExpr("item_a AS a", "item_b AS b")
    ).withColumnRenamed("node", "item")
    return audiences.sizes.rows.join(components, "item", "left").selectExpr(
        "item",
        "coalesce(component, item) AS family_id",
        "coalesce(component_size, 1) AS family_size",
    )
