"""Count itemset support and find the baskets that contain any of the given itemsets.

A dense basket can contain thousands of candidate itemsets, and neither operation needs those matches as rows.
Tasks therefore compute partial results on bitmaps, which Spark combines. Three strategies give the same output:

- Small itemset tables are broadcast, so the baskets are not shuffled.
- Larger tables are range-partitioned by prefix into pages and the baskets are hashed into shards. Each page is
  cogrouped with the relevant part of each shard.
- Itemsets that span very many distinct items are sparse, so the containment join is more efficient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.kernels.sets import ItemsetPage
from basketry.operators.baskets import (
    build_baskets_for_itemsets,
    count_baskets,
    members,
    with_support,
)
from basketry.operators.containment import SetIndex, match_itemsets
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.partitioning import repartition_across_tasks
from basketry.session import first_value
from basketry.storage.scratch import stash

# Limits the bitmaps for one slice of baskets to 64 MB.
MOST_BITMAP_ITEMS = 32_768
PAGE_BYTES = 32 << 20
ENTRIES_PER_SHARD = 16_000_000

PageFunction = Callable[
    [ItemsetPage, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class PackedBaskets:
    """Encoded baskets. ``unpack`` decodes each partition of ``parcels`` into basket rows matching ``schema``."""

    parcels: DataFrame
    unpack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType

    def rows(self) -> DataFrame:
        """Unpack into one row per basket."""
        return self.parcels.mapInArrow(self.unpack, self.schema)


class ItemsetPages:
    """Itemsets range-partitioned into similarly sized pages. Those in a ``page`` share prefixes, so use few items."""

    def __init__(self, itemsets: DataFrame, n_pages: int):
        self.sets = stash(
            itemsets.repartitionByRange(n_pages, "itemset").withColumn(
                "page", F.spark_partition_id()
            )
        )
        page_items = self.sets.selectExpr(
            "page", "itemset[0] AS lead", "explode(itemset) AS item"
        )
        agg_exprs = F.collect_set("lead").alias("_leads"), F.collect_set("item").alias(
            "_members"
        )
        self._directory = SizedTable.of(page_items.groupBy("page").agg(*agg_exprs))

    def route(self, baskets: DataFrame) -> DataFrame:
        """Copy each basket to every ``page`` with an itemset starting with one of its items, keeping only that page's items."""
        last_page = first_value(self._directory.rows, F.max("page"))
        replicated = lookup_join(
            baskets.selectExpr("*", f"explode(sequence(0, {last_page})) AS page"),
            self._directory,
            "page",
        )
        matched = replicated.where(F.arrays_overlap("items", "_leads"))
        return matched.withColumn(
            "items", F.array_intersect("_members", "items")
        ).select(*baskets.columns, "page")


class ItemsetCounter:
    """Reusable counter that matches distinct, nonempty itemsets against any number of basket DataFrames.

    ``label_cols`` names columns of ``itemsets`` that `holders` groups its results by, in addition to ``k``.
    An itemset may appear under several labels, unless it will be counted.
    """

    def __init__(self, itemsets: DataFrame, label_cols: Sequence[str] = ()):
        self._labels = [*label_cols, "k"]
        self._sized = SizedTable.of(
            itemsets.select("itemset", *label_cols, F.size("itemset").alias("k"))
        )
        self._shipped = broadcast_itemsets(self._sized)
        self.sets = self._sized.rows
        self._is_sparse = (
            self._shipped is None and members(self.sets).count() > MOST_BITMAP_ITEMS
        )

    def count(
        self, baskets: DataFrame | PackedBaskets, per: str | None = None
    ) -> DataFrame:
        """Return ``itemset, k, support_count`` for the itemsets contained in at least one basket.

        ``per`` names a low-cardinality, non-null column of ``baskets`` to group the counts by.
        If the itemsets are broadcast, packed baskets are unpacked and counted in one step, without becoming Spark rows.
        """
        group_cols = [per] if per else []
        is_packed = isinstance(baskets, PackedBaskets)
        basket_rows = (baskets.rows() if is_packed else baskets).select(
            "basket_id", "items", *group_cols
        )
        count_template = self.sets.selectExpr("itemset", "k", "0L AS support_count")
        schema = StructType(
            [*count_template.schema, *basket_rows.select(*group_cols).schema]
        )
        if self._is_sparse:
            counts = self._index.match(basket_rows).withColumn(
                "support_count", F.lit(1)
            )
        elif is_packed and self._shipped:
            unpack = baskets.unpack
            counts = self._on_bitmaps(
                baskets.parcels,
                lambda page, batches: page.count(unpack(batches), per),
                schema,
            )
        else:
            counts = self._on_bitmaps(
                basket_rows, partial(ItemsetPage.count, per=per), schema
            )
        return counts.groupBy(*group_cols, "itemset", "k").agg(
            F.sum("support_count").alias("support_count")
        )

    def count_all(self, baskets: DataFrame) -> DataFrame:
        """Like `count`, but include itemsets found in no basket with a count of 0."""
        return self.sets.join(self.count(baskets), ["itemset", "k"], "left").fillna(
            0, ["support_count"]
        )

    def holders(self, baskets: DataFrame) -> DataFrame:
        """Return each row of ``baskets`` once per label and ``k`` for which it contains at least one itemset."""
        if self._shipped:
            return self._held_on_bitmaps(baskets)
        basket_items = baskets.select("basket_id", "items")
        matches = (
            self._index.match(basket_items)
            if self._is_sparse
            else self._held_on_bitmaps(basket_items)
        )
        return baskets.join(
            matches.select("basket_id", *self._labels).distinct(), "basket_id"
        )

    @cached_property
    def _index(self) -> SetIndex:
        return SetIndex(self.sets)

    @cached_property
    def _pages(self) -> ItemsetPages:
        return ItemsetPages(
            self.sets, max(1, math.ceil(self._sized.n_bytes / PAGE_BYTES))
        )

    def _held_on_bitmaps(self, baskets: DataFrame) -> DataFrame:
        schema = StructType([*baskets.schema, *self.sets.select(*self._labels).schema])
        return self._on_bitmaps(baskets, ItemsetPage.holders, schema)

    def _on_bitmaps(
        self, baskets: DataFrame, page_fn: PageFunction, schema: StructType
    ) -> DataFrame:
        if self._sized.n_bytes == 0:
            baskets = baskets.limit(0)
        if self._shipped:
            return map_with_broadcast_itemsets(
                baskets, self._shipped, page_fn, schema, self._labels
            )
        return self._page_by_shard(baskets, page_fn, schema.toNullable())

    def _page_by_shard(
        self, baskets: DataFrame, page_fn: PageFunction, schema: StructType
    ) -> DataFrame:
        label_cols = self._labels
        arrow_schema = to_arrow_schema(schema)

        def process_cogroup(shard: pa.Table, page: pa.Table) -> pa.Table:
            if not len(shard) or not len(page):
                return arrow_schema.empty_table()
            batches = page_fn(
                ItemsetPage(page, label_cols),
                shard.drop_columns(["shard", "page"]).to_batches(),
            )
            return pa.Table.from_batches(
                [batch.cast(arrow_schema) for batch in batches], arrow_schema
            )

        def group_by_shard_and_page(df: DataFrame, shard_expr: str) -> GroupedData:
            return repartition_across_tasks(
                df.selectExpr("*", f"{shard_expr} AS shard"), "shard", "page"
            ).groupBy("shard", "page")

        n_shards = max(
            1,
            math.ceil(first_value(baskets, F.sum(F.size("items"))) / ENTRIES_PER_SHARD),
        )
        shards = group_by_shard_and_page(
            self._pages.route(baskets), f"pmod(xxhash64(basket_id), {n_shards})"
        )
        pages = group_by_shard_and_page(
            self._pages.sets, f"explode(sequence(0L, {n_shards - 1}))"
        )
        return shards.cogroup(pages).applyInArrow(process_cogroup, schema)


def broadcast_itemsets(itemsets: SizedTable) -> Broadcast[pa.Table] | None:
    """Broadcast ``itemset, k`` rows for bitmap matching, or return None if they exceed the size or item limit."""
    if not itemsets.fits_broadcast:
        return None
    table = itemsets.rows.toArrow()
    n_items = len(pc.list_flatten(table["itemset"]).unique())
    return (
        itemsets.rows.sparkSession.sparkContext.broadcast(table)
        if n_items <= MOST_BITMAP_ITEMS
        else None
    )


def map_with_broadcast_itemsets(
    baskets: DataFrame,
    broadcast: Broadcast[pa.Table],
    page_fn: PageFunction,
    schema: StructType,
    label_cols: Sequence[str] = ("k",),
) -> DataFrame:
    """Apply ``page_fn`` to each partition of ``baskets``, using an `ItemsetPage` of the broadcast itemsets."""
    return baskets.mapInArrow(
        lambda batches: page_fn(ItemsetPage(broadcast.value, label_cols), batches),
        schema.toNullable(),
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``itemset, k, support_count`` for each itemset found in a basket. ``itemsets`` must be distinct."""
    if not by:
        return ItemsetCounter(itemsets).count(baskets)
    matches = match_itemsets(
        baskets, itemsets.select(*by, "itemset", F.size("itemset").alias("k")), by
    )
    return matches.groupBy(*by, "itemset", "k").agg(F.count("*").alias("support_count"))


def itemset_support(views: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the exact support of each itemset found in a basket, with no threshold. ``itemsets`` must be distinct."""
    counter = ItemsetCounter(itemsets)
    return with_support(
        counter.count(build_baskets_for_itemsets(views, counter.sets)),
        count_baskets(views),
    )


def reduce_baskets(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each candidate size ``k``, return the full baskets that contain a candidate of that size."""
    return ItemsetCounter(candidates).holders(baskets)
