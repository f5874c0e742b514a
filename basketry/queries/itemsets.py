"""Queries that mine, summarize, rank and compare frequent movie itemsets in the ratings log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators import (
    contrast,
    lattice,
    mining,
    significance,
    summaries,
    top_sets,
    utility,
)
from basketry.operators.baskets import movie_views
from basketry.operators.ratings import get_latest_ratings
from basketry.operators.reports import threshold_sweep
from basketry.operators.sequences import frequent_sequences
from basketry.operators.taxonomy import generalized_itemsets, movie_genres
from basketry.queries.common import ITEMSET_COLUMNS, select_flattened, load_log_views
from basketry.sources.tables import read_table


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine all frequent movie itemsets, with no size limit."""
    return select_flattened(
        mining.frequent_itemsets(load_log_views(spark, data_dir), min_support),
        *ITEMSET_COLUMNS,
    )


def frequent_itemsets_max_size(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, max_size: int = 3
) -> DataFrame:
    """Mine frequent itemsets of up to ``max_size`` items, for low thresholds where the full result would be huge."""
    itemsets = mining.frequent_itemsets(
        load_log_views(spark, data_dir), min_support, max_size=max_size
    )
    return select_flattened(itemsets, *ITEMSET_COLUMNS)


def level_stats(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Count the frequent itemsets, derivable rules and distinct movies for each itemset size."""
    stats = lattice.level_stats(
        mining.frequent_itemsets(load_log_views(spark, data_dir), min_support)
    )
    return stats.withColumnRenamed("n_items", "n_movies")


def closed_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the frequent itemsets that have no superset with the same support count (a lossless summary)."""
    itemsets = mining.frequent_itemsets(load_log_views(spark, data_dir), min_support)
    return select_flattened(lattice.closed_itemsets(itemsets), *ITEMSET_COLUMNS)


def maximal_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the frequent itemsets that have no frequent superset."""
    itemsets = mining.frequent_itemsets(load_log_views(spark, data_dir), min_support)
    return select_flattened(lattice.maximal_itemsets(itemsets), *ITEMSET_COLUMNS)


def minimal_rare_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the support of infrequent itemsets whose proper subsets are all frequent (the negative border)."""
    return select_flattened(
        contrast.minimal_rare_itemsets(load_log_views(spark, data_dir), min_support),
        *ITEMSET_COLUMNS,
    )


def top_itemsets(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Rank the most frequent itemsets of sizes 2, 3 and 4, without a support threshold."""
    ranked_itemsets = top_sets.top_itemsets(
        load_log_views(spark, data_dir), (2, 3, 4), limit
    )
    return select_flattened(ranked_itemsets, *ranked_itemsets.columns)


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets, rules, movies and covered users per itemset size at support thresholds from 5% to 30%."""
    sweep = threshold_sweep(load_log_views(spark, data_dir), (5, 10, 15, 20, 30))
    return sweep.withColumnsRenamed({"n_items": "n_movies", "n_baskets": "n_users"})


def itemsets_per_year(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_count: int = 5,
) -> DataFrame:
    """Mine frequent itemsets per calendar year in a single job, with support relative to that year's users.

    ``min_count`` guards against spurious itemsets from years with very few users.
    """
    views = load_log_views(spark, data_dir, F.year("rated_on").alias("rated_year"))
    itemsets = mining.frequent_itemsets(
        views, min_support, min_count=min_count, by=["rated_year"]
    )
    return select_flattened(itemsets, "rated_year", *ITEMSET_COLUMNS)


def emerging_itemsets(
    spark: SparkSession, data_dir: str, late_from: str = "2023-01-01"
) -> DataFrame:
    """Compare itemset support between views before ``late_from`` and views on or after that date."""
    is_late = F.col("rated_on") >= F.lit(late_from).cast("date")
    support_changes = contrast.emerging_itemsets(
        load_log_views(spark, data_dir, is_late.alias("is_late"))
    )
    return select_flattened(support_changes, *support_changes.columns)


def movie_genre_itemsets(
    spark: SparkSession, data_dir: str, max_size: int = 3
) -> DataFrame:
    """Mine generalized itemsets of movies and genres, so that infrequent movies contribute through their genres."""
    genres = movie_genres(read_table(spark, data_dir, "movies"))
    itemsets = generalized_itemsets(
        load_log_views(spark, data_dir), genres, max_size=max_size
    )
    return select_flattened(
        itemsets,
        "items AS movies",
        "array_join(categories, '|') AS genres",
        "k",
        "support_count",
        "support",
    )


def viewing_sequences(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine frequent movie sequences by first view date. Movies first viewed on the same day count in neither order."""
    sequences = frequent_sequences(
        load_log_views(spark, data_dir, "rated_on"), "rated_on", min_support
    )
    return select_flattened(
        sequences, "sequence AS movie_sequence", "k", "support_count", "support"
    )


def high_utility_itemsets(
    spark: SparkSession, data_dir: str, min_share: float = 0.05, min_users: int = 5
) -> DataFrame:
    """Mine itemsets that account for a large share of the sum of all ratings, including infrequent itemsets."""
    latest_ratings = get_latest_ratings(read_table(spark, data_dir, "ratings")).filter(
        "rating IS NOT NULL"
    )
    itemsets = utility.high_utility_itemsets(
        movie_views(latest_ratings, latest_ratings.rating.alias("utility")),
        min_share,
        min_users,
    )
    return select_flattened(
        itemsets, "itemset", "k", "support_count AS n_users", "utility", "share"
    )


def summary_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, limit: int = 30
) -> DataFrame:
    """Select up to ``limit`` itemsets that best compress the baskets, instead of thousands of overlapping ones."""
    summary = summaries.summary_itemsets(
        load_log_views(spark, data_dir), min_support, limit
    )
    return select_flattened(
        summary, "place", "itemset", "k", "n_baskets AS n_users", "n_saved", "explained"
    )


def surprising_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Test which frequent itemsets have higher support than in random baskets with the same sizes and item counts."""
    significance_results = significance.significant_itemsets(
        load_log_views(spark, data_dir), min_support
    )
    return select_flattened(significance_results, *significance_results.columns)
