"""Approximate queries over the ratings log, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import sketches
from basketry.operators.mining import approx_frequent_itemsets
from basketry.queries.common import (
    select_flattened,
    load_candidates,
    load_log_views,
    resolve_output_root,
)
from basketry.sinks.tables import write_table


def sampled_itemsets(
    spark: SparkSession, data_dir: str, max_error: float = 0.02
) -> DataFrame:
    """Estimate frequent itemsets from a sample of users sized to keep each support within ``max_error``."""
    itemsets = sketches.sampled_itemsets(
        load_log_views(spark, data_dir), max_error=max_error
    )
    return select_flattened(itemsets, "itemset", "k", "support AS est_support")


def approx_heavy_pairs(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find approximately frequent movie pairs, pruning infrequent pairs within each task.

    Counts may be underestimated by up to ``max_error`` times the number of users, but are never overestimated.
    """
    pairs = approx_frequent_itemsets(
        load_log_views(spark, data_dir), min_support, max_error, max_size=2
    ).filter("k = 2")
    return pairs.selectExpr(
        "itemset[0] AS movie_a", "itemset[1] AS movie_b", "support_count AS est_count"
    )


def approx_movie_audience(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a sketch of users per movie and year, then estimate yearly and overall distinct user counts."""
    period = F.expr("coalesce(string(year(rated_on)), 'undated') AS period")
    yearly_sketches = sketches.audience_sketches(
        load_log_views(spark, data_dir, period), ["period"]
    )
    stored_sketches = write_table(
        yearly_sketches, f"{resolve_output_root(spark, output_root)}/audience_sketches"
    )
    with_overall_period = stored_sketches.withColumn(
        "period", F.expr("explode(array(period, 'all'))")
    )
    estimates = sketches.estimate_audiences(with_overall_period, ["period"])
    return estimates.selectExpr("item AS movie_id", "period", "estimate AS est_users")


def approx_candidate_support(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a sketch of users per movie, then estimate each candidate's support count from the sketches alone."""
    movie_sketches = sketches.overlap_sketches(load_log_views(spark, data_dir))
    stored_sketches = write_table(
        movie_sketches, f"{resolve_output_root(spark, output_root)}/overlap_sketches"
    )
    estimates = sketches.estimate_support(
        stored_sketches, load_candidates(spark, data_dir)
    )
    return select_flattened(estimates, "itemset", "k", "estimate AS est_count")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of basket size and users per movie, to gauge the cost of a mining run in advance."""
    return sketches.size_quantiles(
        load_log_views(spark, data_dir), (500, 900, 990, 999, 1000)
    )
