"""Market basket analysis on commerce data, with baskets keyed by order, customer, or user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import (
    count_baskets,
    distinct_views,
    to_views,
    with_support,
)
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.mining import frequent_itemsets
from basketry.operators.pairs import pair_counts
from basketry.operators.rules import association_rules
from basketry.queries.common import ITEMSET_COLUMNS, select_flattened
from basketry.sources.tables import read_table
from basketry.storage.scratch import stash


def brand_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.003
) -> DataFrame:
    """Mine association rules between brands that appear in the same order."""
    parts = read_table(spark, data_dir, "part").withColumnRenamed(
        "p_partkey", "l_partkey"
    )
    line_items = lookup_join(
        read_table(spark, data_dir, "lineitem"), SizedTable.stored(parts), "l_partkey"
    )
    itemsets = frequent_itemsets(
        stash(to_views(line_items, "l_orderkey", "p_brand")), min_support
    )
    return select_flattened(
        association_rules(itemsets),
        "antecedent",
        "consequent",
        "k",
        "support",
        "confidence",
    )


def daily_event_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Find event types that frequently co-occur for the same user on the same calendar day."""
    events = read_table(spark, data_dir, "events").dropna()
    views = to_views(
        events, F.struct("user_id", F.col("ts").cast("date").alias("day")), "event_type"
    )
    return select_flattened(frequent_itemsets(views, min_support), *ITEMSET_COLUMNS)


def customer_part_pairs(
    spark: SparkSession, data_dir: str, min_count: int = 3
) -> DataFrame:
    """Find part pairs bought by at least ``min_count`` customers; the data is too sparse for a relative threshold."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    purchases = lookup_join(
        read_table(spark, data_dir, "lineitem"), SizedTable.stored(orders), "l_orderkey"
    )
    views = stash(distinct_views(to_views(purchases, "o_custkey", "l_partkey")))
    pairs = with_support(pair_counts(views, min_count), count_baskets(views))
    return pairs.selectExpr(
        "item_a AS part_a", "item_b AS part_b", "support_count", "support"
    )
