"""Training jobs that fit a model on a training split and evaluate it on a holdout split.

Metrics are logged and written to the single-row ``report`` table under the output root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from basketry.models.holdout import (
    hit_report,
    is_held_out,
    mark_hits,
    train_test_split_views,
)
from basketry.models.neighbours import NeighbourModel
from basketry.models.stars import BiasModel
from basketry.operators.mining import frequent_itemsets
from basketry.operators.partitioning import repartition_by_row_count
from basketry.operators.ratings import get_latest_ratings
from basketry.operators.rulebook import RuleBook
from basketry.operators.rules import rules_from_counts
from basketry.sinks.tables import write_table
from basketry.storage.scratch import stash

_log = logging.getLogger(__name__)


def train_rule_recommender(
    views: DataFrame, output_root: str, min_support: float, max_size: int, limit: int
) -> DataFrame:
    """Write ``rules`` mined from the training split; write recommendations to ``offers`` and return them with ``is_hit``."""
    train, test = train_test_split_views(views)
    rules = rules_from_counts(frequent_itemsets(train, min_support, max_size=max_size))
    rules = write_table(
        rules.select("antecedent", "consequent", "support", "confidence"),
        f"{output_root}/rules",
    )
    recommendations = write_table(
        mark_hits(RuleBook(rules).recommend(train, limit), test),
        f"{output_root}/offers",
    )
    _write_metrics_report(
        hit_report(test, rules=recommendations.filter("is_hit")), output_root
    )
    return recommendations


def train_taste_recommender(
    views: DataFrame, output_root: str, limit: int
) -> DataFrame:
    """Write `NeighbourModel` recommendations to ``offers``, evaluate them against a popularity baseline and return them."""
    train, test = train_test_split_views(views)
    model = NeighbourModel(train)
    recommendations = write_table(model.recommend(limit), f"{output_root}/offers")
    # Size the partitions for the model's recommendations plus as many baseline rows,
    # since both are shuffled to match the test set's partitioning.
    test = repartition_by_row_count(
        test, 2 * recommendations.count(), "basket_id", "item"
    )
    _write_metrics_report(
        hit_report(test, model=recommendations, popularity=model.most_popular(limit)),
        output_root,
    )
    return recommendations


def train_rating_predictor(ratings_log: DataFrame, output_root: str) -> DataFrame:
    """Write and return ``predictions`` for held-out and unrated views, evaluated against a global mean baseline."""
    ratings = stash(get_latest_ratings(ratings_log))
    needs_prediction = ratings.rating.isNull() | is_held_out(
        "user_id", "movie_id", one_in=10
    )
    model = BiasModel(ratings.filter(~needs_prediction))
    predictions = write_table(
        model.predict(ratings.filter(needs_prediction)), f"{output_root}/predictions"
    )
    _write_metrics_report(model.error_report(predictions), output_root)
    return predictions


def _write_metrics_report(metrics: DataFrame, output_root: str) -> None:
    _log.info(
        "%s: %s",
        output_root,
        write_table(metrics, f"{output_root}/report").first().asDict(),
    )
