"""Queries that mine association rules from the ratings log or apply previously published rules to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators import rules
from basketry.operators.joins import lookup_join
from basketry.operators.mining import frequent_itemsets
from basketry.operators.ratings import sort_opinions_by_movie, opinion_views
from basketry.operators.rulebook import RuleBook, backtest_rules, evaluate_rules
from basketry.operators.sittings import sittings
from basketry.queries.common import (
    HIGH_CONFIDENCE_THRESHOLD,
    select_flattened,
    load_log_views,
    resolve_output_root,
    load_published_rules,
)
from basketry.sinks.tables import write_table
from basketry.sources.tables import read_table
from basketry.storage.scratch import stash


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Derive rules from every frequent itemset of two or more movies, using each movie in turn as the consequent."""
    mined_rules = rules.association_rules(
        frequent_itemsets(load_log_views(spark, data_dir), min_support), min_confidence
    )
    return select_flattened(
        mined_rules, "antecedent", "consequent", "k", "support", "confidence"
    )


def rule_measures(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute each rule's lift, leverage and conviction, to distinguish real associations from popularity effects."""
    rule_metrics = rules.measure_rules(
        frequent_itemsets(load_log_views(spark, data_dir), min_support)
    )
    return select_flattened(
        rule_metrics,
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "lift",
        "leverage",
        "conviction",
    )


def top_rules_per_antecedent(
    spark: SparkSession, data_dir: str, output_root: str | None = None, limit: int = 3
) -> DataFrame:
    """Write a lookup table of the highest-confidence consequents for each antecedent, with their movie titles."""
    top_rules = rules.best_rules_per_antecedent(
        rules.rules_from_counts(frequent_itemsets(load_log_views(spark, data_dir))),
        limit,
    )
    titles = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id AS consequent", "title"
    )
    lookup_table = select_flattened(
        lookup_join(top_rules, titles, "consequent", "left"),
        "antecedent",
        "place",
        "consequent",
        "title",
        "confidence",
    )
    return write_table(
        lookup_table, f"{resolve_output_root(spark, output_root)}/top_rules"
    )


def non_redundant_rules(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Drop rules for which a more general rule with the same consequent has equal or higher confidence."""
    pruned_rules = rules.non_redundant_rules(
        frequent_itemsets(load_log_views(spark, data_dir), min_support)
    )
    return select_flattened(pruned_rules, *pruned_rules.columns)


def opinion_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Mine rules over likes (``+id``) and dislikes (``-id``) rather than views alone."""
    itemsets = frequent_itemsets(
        stash(opinion_views(read_table(spark, data_dir, "ratings"))), min_support
    )
    mined_rules = rules.association_rules(itemsets).withColumn(
        "antecedent", sort_opinions_by_movie("antecedent")
    )
    return select_flattened(
        mined_rules, "antecedent", "consequent", "support", "confidence"
    )


def sitting_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Mine rules from per-session baskets rather than full user histories, to recommend what to watch next."""
    sessions = sittings(load_log_views(spark, data_dir, "loaded_at"), "loaded_at")
    views = stash(sessions).selectExpr(
        "struct(basket_id, started_at) AS basket_id", "explode(items) AS item"
    )
    rule_metrics = rules.measure_rules(frequent_itemsets(views, min_support))
    return select_flattened(
        rule_metrics, "antecedent", "consequent", "support", "confidence", "lift"
    )


def rule_holdout_check(
    spark: SparkSession, data_dir: str, future_from: str = "2024-01-01"
) -> DataFrame:
    """Backtest rules mined from views before ``future_from`` by counting users who later viewed the consequent."""
    views = load_log_views(spark, data_dir, "rated_on")
    is_holdout = views.rated_on >= F.lit(future_from).cast("date")
    backtest_results = backtest_rules(
        views.filter(~is_holdout), views.filter(is_holdout)
    )
    return select_flattened(backtest_results, *backtest_results.columns)


def recommend_from_rules(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Apply the published rules to each user's basket and recommend the top-scoring unseen movies."""
    recommendations = RuleBook(load_published_rules(spark, data_dir)).recommend(
        load_log_views(spark, data_dir), limit
    )
    return recommendations.selectExpr(
        "basket_id AS user_id", "place", "item AS movie_id", "score", "n_rules"
    )


def recheck_published_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each published rule against the current log to check whether it still holds."""
    evaluated_rules = evaluate_rules(
        load_published_rules(spark, data_dir), load_log_views(spark, data_dir)
    )
    return select_flattened(evaluated_rules, *evaluated_rules.columns)


def chain_rules(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = HIGH_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Forward-chain the high-confidence published rules over each basket and return all inferred movies."""
    inferred_items = RuleBook(
        load_published_rules(spark, data_dir, min_confidence)
    ).chain(load_log_views(spark, data_dir))
    return inferred_items.selectExpr(
        "basket_id AS user_id", "item AS movie_id", "step AS round_no"
    )
