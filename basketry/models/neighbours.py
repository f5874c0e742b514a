"""Item-based collaborative filtering (Deshpande and Karypis, 2004), with recommendations for every basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.partitioning import repartition_by_row_count
from basketry.operators.ranking import add_global_rank, top_per_group
from basketry.operators.similarity import Audiences
from basketry.storage.scratch import stash

# Votes are fixed-point integers at this scale, so their sum doesn't depend on the order of summation.
_FIXED_POINT_SCALE = 1 << 32


class NeighbourModel:
    """Item-based k-NN recommender: each item in a basket votes for its neighbours, weighted by cosine similarity.

    Similarity compares the items' audiences (the baskets containing them). ``shrinkage`` is added to both audience
    sizes to down-weight chance co-occurrences of rare items. Internally, items are identified by popularity *rank*,
    with ties going to the lower item, so a basket's most popular unseen items are simply its lowest missing ranks.
    """

    def __init__(
        self,
        views: DataFrame,
        n_neighbours: int = 10,
        shrinkage: int = 10,
        min_cooccurrences: int = 2,
    ):
        audiences = Audiences(views)
        item_ranks = add_global_rank(
            audiences.sizes.rows, [F.desc("n"), "item"]
        ).selectExpr("item", "place AS rank")
        self._ranks = SizedTable(item_ranks, audiences.sizes.n_bytes)

        def squared_cosine(n_both, n_left, n_right):
            return n_both * n_both / ((n_left + shrinkage) * (n_right + shrinkage))

        neighbours = audiences.nearest(squared_cosine, n_neighbours, min_cooccurrences)
        neighbours = lookup_join(
            neighbours, self._ranks.select("item", "rank AS voter"), "item"
        )
        neighbours = lookup_join(
            neighbours, self._ranks.select("item AS other", "rank"), "other"
        )
        votes = neighbours.selectExpr(
            "voter",
            "rank",
            f"bigint(sqrt(similarity) * {_FIXED_POINT_SCALE}) AS vote",
            "place",
        )
        # Each item also votes for itself once, which flags items already in a basket without searching the basket.
        ranks_with_self_sql = (
            "explode(if(place = 1, array(rank, voter), array(rank))) AS rank"
        )
        self._votes = SizedTable.of(
            votes.selectExpr("voter", ranks_with_self_sql, "vote")
        )
        n_views = audiences.views.count()
        self._most_votes = n_views * (n_neighbours + 1)
        ranked_views = repartition_by_row_count(
            lookup_join(audiences.views, self._ranks, "item"), n_views, "basket_id"
        )
        self._baskets = stash(
            ranked_views.groupBy("basket_id").agg(F.collect_list("rank").alias("ranks"))
        )

    def recommend(self, limit: int) -> DataFrame:
        """Return ``basket_id, place, item, score`` for the top ``limit`` unseen items per training basket.

        Ties are broken by popularity. If too few items receive a vote, the list is padded with popular items scored
        0, so it is shorter than ``limit`` only if there are not enough unseen items.
        """
        baskets = repartition_by_row_count(
            self._baskets, self._most_votes + limit * self._baskets.count(), "basket_id"
        )
        # Encode fallback items as negative voters: they match nothing in the left join and become candidates themselves.
        voters_sql = f"explode(concat(ranks, transform({_popular_unseen_sql(limit)}, rank -> -rank)))"
        votes = lookup_join(
            baskets.withColumn("voter", F.expr(voters_sql)),
            self._votes,
            "voter",
            "left",
        )
        votes = votes.withColumn("rank", F.expr("coalesce(rank, abs(voter))"))
        scores = votes.groupBy("basket_id", "rank").agg(
            F.expr(f"coalesce(sum(vote), 0) / {_FIXED_POINT_SCALE} AS score"),
            F.expr("bool_or(rank = voter) AS is_own"),
        )
        top_items = top_per_group(
            scores.filter("NOT is_own"), ["basket_id"], [F.desc("score"), "rank"], limit
        )
        return lookup_join(top_items, self._ranks, "rank").select(
            "basket_id", "place", "item", "score"
        )

    def most_popular(self, limit: int) -> DataFrame:
        """Return the popularity baseline as ``basket_id, item``: the most popular items not already in each basket."""
        recommendations = self._baskets.withColumn(
            "rank", F.expr(f"explode({_popular_unseen_sql(limit)})")
        )
        return lookup_join(recommendations, self._ranks, "rank").select(
            "basket_id", "item"
        )


def _popular_unseen_sql(limit: int) -> str:
    """Build the SQL expression for the ``limit`` lowest ranks not in a basket.

    It may include ranks beyond the end of the catalogue; these sort last and match no item.
    """
    return (
        f"slice(array_except(sequence(1L, size(ranks) + {limit}), ranks), 1, {limit})"
    )
