"""Build baskets from views and compute single-item support."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, check_min_support, share
from basketry.functions.sets import collect_canonical_set
from basketry.operators.joins import lookup_join
from basketry.storage.scratch import checkpoint


def to_views(
    df: DataFrame,
    basket_col: Column | str,
    item_col: Column | str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Select the given columns as ``basket_id`` and ``item``, dropping rows where either is null."""
    basket_col, item_col = (
        F.col(column) if isinstance(column, str) else column
        for column in (basket_col, item_col)
    )
    views = df.select(
        basket_col.alias("basket_id"), item_col.alias("item"), *extra_cols
    )
    return views.filter("basket_id IS NOT NULL AND item IS NOT NULL")


def movie_views(ratings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert ratings to views, with users as baskets and movies as items, regardless of the rating value."""
    return to_views(ratings, "user_id", "movie_id", *extra_cols)


def union_views(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )


def filter_by_max_item_id(views: DataFrame, max_item_id: int | None) -> DataFrame:
    """Keep items up to and including ``max_item_id``, or all items if it is None."""
    return views if max_item_id is None else views.filter(F.col("item") <= max_item_id)


def filter_by_max_basket_id(views: DataFrame, max_basket_id: int | None) -> DataFrame:
    """Keep baskets with an ID strictly below ``max_basket_id``, or all baskets if it is None."""
    return (
        views
        if max_basket_id is None
        else views.filter(F.col("basket_id") < max_basket_id)
    )


def distinct_views(views: DataFrame) -> DataFrame:
    """Return the distinct ``basket_id, item`` pairs."""
    return views.select("basket_id", "item").distinct()


def count_baskets(views: DataFrame) -> int:
    """Count baskets exactly. This is the support denominator, so an approximate count would shift the threshold."""
    return views.select("basket_id").distinct().count()


def build_baskets(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate views into one row per basket with its distinct items.

    Items are deduplicated before the shuffle, so row size is bounded by the catalogue size however many
    views the basket has. Jobs that need only some items should filter the views first.
    """
    return views.groupBy(*by, "basket_id").agg(
        collect_canonical_set("item").alias("items")
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one ``basket_id, item`` row per item."""
    return baskets.select("basket_id", F.explode("items").alias("item"))


def item_counts(views: DataFrame) -> DataFrame:
    """Return ``item, support_count``, the number of distinct baskets containing each item."""
    return (
        distinct_views(views).groupBy("item").agg(F.count("*").alias("support_count"))
    )


def with_support(counts: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``n_baskets`` and ``support`` columns to a DataFrame with a ``support_count`` column."""
    with_total = counts.withColumn("n_baskets", F.lit(n_baskets).cast("bigint"))
    return with_total.withColumn("support", share("support_count", "n_baskets"))


def item_support(views: DataFrame, n_baskets: int | None = None) -> DataFrame:
    """Return ``item, support_count, n_baskets, support`` for every item."""
    return with_support(
        item_counts(views), count_baskets(views) if n_baskets is None else n_baskets
    )


def filter_frequent(
    support_df: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Keep rows whose support is strictly above ``min_support``."""
    check_min_support(min_support)
    return support_df.filter(F.col("support") > min_support)


def frequent_items(
    views: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the rows of `item_support` strictly above ``min_support``, eagerly checkpointed."""
    return checkpoint(filter_frequent(item_support(views), min_support))


def filter_views_by_items(views: DataFrame, items: DataFrame) -> DataFrame:
    """Keep views whose item appears in ``items``, preserving all columns and duplicates."""
    return lookup_join(views, items.select("item"), "item", "left_semi")


def members(itemsets: DataFrame, column: str = "itemset") -> DataFrame:
    """Return the distinct items across all itemsets as an ``item`` column."""
    return itemsets.select(F.explode(column).alias("item")).distinct()


def build_baskets_for_itemsets(views: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Build baskets from only the items that occur in ``itemsets``, omitting baskets that have none of them."""
    return build_baskets(filter_views_by_items(views, members(itemsets)))
