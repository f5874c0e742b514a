"""Generalized itemset mining over items and their categories, so that rare items contribute to category support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.mining import frequent_itemsets


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return ``item, categories`` with each movie's genres trimmed, lowercased and deduplicated, dropping blanks."""
    genres_expr = "array_distinct(filter(transform(genres, genre -> lower(trim(genre))), genre -> genre != ''))"
    return movies.selectExpr("movie_id AS item", f"{genres_expr} AS categories")


def generalized_itemsets(
    views: DataFrame,
    taxonomy: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets over items and categories, returning ``items, categories, k, support_count, support``.

    ``taxonomy`` has one ``item, categories`` row per item; items missing from it have no categories. Itemsets
    containing both an item and one of its own categories are redundant and are excluded (Srikant and
    Agrawal, VLDB 1995).
    """
    item_type = views.schema["item"].dataType.simpleString()
    # Items and categories are both mined as strings, distinguished by a one-letter prefix.
    parents = SizedTable.of(
        taxonomy.selectExpr(
            "item", "transform(categories, name -> 'c' || name) AS parents"
        )
    )
    extended_views = lookup_join(
        views.select("basket_id", "item"), parents, "item", "left"
    ).selectExpr(
        "basket_id",
        "explode(array_append(coalesce(parents, array()), 'i' || string(item))) AS item",
    )

    def extract_members(prefix: str, data_type: str) -> str:
        filter_expr = f"filter(itemset, member -> startswith(member, '{prefix}'))"
        return f"sort_array(transform({filter_expr}, member -> cast(substring(member, 2) AS {data_type})))"

    itemsets = frequent_itemsets(
        extended_views, min_support, max_size=max_size
    ).selectExpr(
        "*",
        f"{extract_members('i', item_type)} AS items",
        f"{extract_members('c', 'string')} AS categories",
    )
    item_parents = lookup_join(
        itemsets.select("itemset", F.explode("items").alias("item")), parents, "item"
    )
    redundant = item_parents.filter(F.arrays_overlap("itemset", "parents")).select(
        "itemset"
    )
    return itemsets.join(redundant, "itemset", "left_anti").select(
        "items", "categories", "k", "support_count", "support"
    )
