"""Queries on movie audience overlap and user history similarity in the ratings log."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import contrast, duplicates, similarity
from basketry.operators.baskets import build_baskets
from basketry.operators.graphs import bipartite_core
from basketry.operators.summaries import covering_items
from basketry.queries.common import BASKET_COLUMNS, select_flattened, load_log_views


def pair_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of frequent movies for positive or negative association using a chi-squared test."""
    pair_stats = contrast.pair_dependence(load_log_views(spark, data_dir))
    return pair_stats.withColumnsRenamed({"item_a": "movie_a", "item_b": "movie_b"})


def long_tail_rules(
    spark: SparkSession, data_dir: str, min_count: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Find high-confidence rules among infrequent movies, such as sequels, that the support threshold excludes."""
    return similarity.long_tail_rules(
        load_log_views(spark, data_dir), min_count, min_confidence
    )


def similar_movies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most similar movies for each movie, ranked by Jaccard similarity of their audiences."""
    neighbours = similarity.similar_items(load_log_views(spark, data_dir), limit)
    return neighbours.selectExpr(
        "item AS movie_id", "place", "other AS similar_id", "n_both", "similarity"
    )


def movie_families(
    spark: SparkSession, data_dir: str, min_count: int = 3, min_percent: int = 30
) -> DataFrame:
    """Cluster related movies, such as series, into connected components of the audience similarity graph."""
    components = similarity.item_families(
        load_log_views(spark, data_dir), min_count, Fraction(min_percent, 100)
    )
    return components.withColumnRenamed("item", "movie_id")


def near_duplicate_baskets(
    spark: SparkSession,
    data_dir: str,
    min_movies: int = 40,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find users with near-duplicate histories. Short histories are excluded because they can match by chance."""
    large_baskets = build_baskets(load_log_views(spark, data_dir)).filter(
        F.size("items") >= min_movies
    )
    pairs = duplicates.near_duplicate_baskets(large_baskets, min_similarity)
    return pairs.withColumnsRenamed({"basket_a": "user_a", "basket_b": "user_b"})


def covering_movies(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Greedily select movies to maximize the number of users who have seen at least one (maximum coverage)."""
    return covering_items(load_log_views(spark, data_dir), limit).withColumnRenamed(
        "item", "movie_id"
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_movies: int = 10, min_users: int = 10
) -> DataFrame:
    """Iteratively prune rare movies and small baskets, leaving the bipartite core where large itemsets can occur."""
    return select_flattened(
        bipartite_core(load_log_views(spark, data_dir), min_movies, min_users),
        *BASKET_COLUMNS,
    )
