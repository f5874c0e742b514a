"""Set-containment join that matches baskets to the itemsets they contain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from basketry.functions.sets import contains_all
from basketry.operators.joins import SizedTable, lookup_join, total_bytes
from basketry.storage.scratch import checkpoint_with_aggregates, stash


class SetIndex:
    """Reusable index of rows with a nonempty itemset, for containment joins against baskets.

    Each row is keyed by one item of its itemset, the *anchor*. An equi-join then compares a basket only
    with rows anchored at one of its own items, and with each such row at most once. The anchor is the
    item that occurs in the fewest itemsets. Popular items occur in many, so this choice limits join key
    skew without scanning the baskets.

    Rows that are equal in every column are deduplicated.
    """

    def __init__(
        self, itemsets: DataFrame, column: str = "itemset", by: Sequence[str] = ()
    ):
        self._column = column
        self._keys = [*by, "_anchor"]
        exploded = itemsets.withColumn("_anchor", F.explode(column))
        item_frequencies = exploded.groupBy(*self._keys).agg(
            F.count("*").alias("_n_sets")
        )
        rarest_item = F.min(F.struct("_n_sets", "_anchor"))["_anchor"].alias("_anchor")
        anchored = (
            exploded.join(item_frequencies, self._keys)
            .groupBy(*itemsets.columns)
            .agg(rarest_item)
        )
        anchored, n_bytes, self._max_size = checkpoint_with_aggregates(
            anchored, total_bytes(anchored), F.max(F.size(column))
        )
        self._anchored = SizedTable(anchored, n_bytes)

    @property
    def sets(self) -> DataFrame:
        """The indexed rows."""
        return self._anchored.rows.drop("_anchor")

    def match(self, baskets: DataFrame, items_col: str = "items") -> DataFrame:
        """Join each basket to the indexed rows whose itemset it contains, returning the columns of both.

        The index is broadcast if it is small enough. Otherwise it is probed with narrow rows, one per item,
        and the candidate matches are joined back to the baskets, so each full basket is shuffled only once.
        """
        contains_itemset = contains_all(items_col, self._column, self._max_size)
        if self._anchored.fits_broadcast:
            probes = baskets.withColumn("_anchor", F.explode(items_col))
            return (
                lookup_join(probes, self._anchored, self._keys)
                .filter(contains_itemset)
                .drop("_anchor")
            )
        scalar_cols = [
            field.name
            for field in baskets.schema
            if isinstance(field.dataType, AtomicType)
        ]
        keyed_baskets = stash(
            baskets.withColumn("_basket", F.xxhash64(*scalar_cols, items_col))
        )
        basket_keys = [*self._keys[:-1], "_basket"]
        probes = keyed_baskets.select(
            *basket_keys, F.explode(items_col).alias("_anchor")
        ).distinct()
        candidates = lookup_join(probes, self._anchored, self._keys).drop("_anchor")
        return (
            candidates.join(keyed_baskets, basket_keys)
            .filter(contains_itemset)
            .drop("_basket")
        )


def match_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``basket_id`` and the columns of ``itemsets`` for each basket and itemset it fully contains."""
    return (
        SetIndex(itemsets, by=by).match(baskets).select("basket_id", *itemsets.columns)
    )
