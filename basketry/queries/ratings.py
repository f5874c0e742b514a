"""Queries over the ratings log: per-movie support, user baskets and incrementally maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators import baskets
from basketry.operators.ratings import profile_loads
from basketry.plans.maintenance import LatestRatings, StoredItemsets, merge_into_baskets
from basketry.queries.common import (
    BASKET_COLUMNS,
    select_flattened,
    load_log_views,
    resolve_output_root,
)
from basketry.sinks.results import write_baskets
from basketry.sources.results import parse_basket_views, read_written_baskets
from basketry.sources.tables import read_table


def movie_support(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute each movie's distinct user count and support, and flag the frequent movies."""
    supports = baskets.item_support(load_log_views(spark, data_dir))
    supports = supports.withColumn("is_frequent", F.col("support") > min_support)
    return supports.selectExpr(
        "item AS movie_id", "support_count", "support", "is_frequent"
    )


def keep_frequent_movies(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Filter the log to frequent movies, since only they can appear in a frequent itemset."""
    views = load_log_views(spark, data_dir, "rating", "rated_on")
    filtered_views = baskets.filter_views_by_items(
        views, baskets.frequent_items(views, min_support)
    )
    return filtered_views.selectExpr(
        "item AS movie_id", "basket_id AS user_id", "rating", "rated_on"
    )


def build_baskets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export one basket per user as text, and return the baskets read back from the written files."""
    root = resolve_output_root(spark, output_root)
    write_baskets(baskets.build_baskets(load_log_views(spark, data_dir)), root)
    return select_flattened(read_written_baskets(spark, root), *BASKET_COLUMNS)


def merge_baskets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the log into the stored basket files, updating existing users' baskets and inserting new users."""
    stored_views = parse_basket_views(read_table(spark, data_dir, "basket_lines")).rows
    merged_baskets = merge_into_baskets(
        stored_views,
        load_log_views(spark, data_dir),
        resolve_output_root(spark, output_root),
    )
    return select_flattened(merged_baskets, *BASKET_COLUMNS, "n_added", "status")


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the log into a table of the latest rating per user and movie, in one batch per ``loaded_at`` year."""
    ratings = read_table(spark, data_dir, "ratings")
    table = LatestRatings(spark, resolve_output_root(spark, output_root))
    for year in ratings.agg(F.sort_array(F.collect_set(F.year("loaded_at")))).first()[
        0
    ]:
        # Unlike year(loaded_at), a range predicate is pushed down to the scan and skips files from other years.
        start, end = (
            f"make_timestamp_ntz({year + offset}, 1, 1, 0, 0, 0)" for offset in (0, 1)
        )
        table.upsert(
            str(year), ratings.filter(f"loaded_at >= {start} AND loaded_at < {end}")
        )
    return table.read()


def refresh_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    new_from: str = "2024-01-01",
) -> DataFrame:
    """Store frequent itemsets for rows loaded before ``new_from``, refresh with the rest, and return the changes."""
    views = load_log_views(spark, data_dir, "loaded_at")
    is_new = views.loaded_at >= F.lit(new_from).cast("timestamp_ntz")
    stored_itemsets = StoredItemsets(spark, resolve_output_root(spark, output_root))
    stored_itemsets.refresh(f"before {new_from}", views.filter(~is_new))
    stored_itemsets.refresh(f"from {new_from}", views.filter(is_new))
    return select_flattened(
        stored_itemsets.last_changes(),
        "itemset",
        "k",
        "old_count",
        "new_count",
        "status",
    )


def rating_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, invalid ratings, unknown movies, late-arriving rows and duplicates per load month."""
    return profile_loads(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
