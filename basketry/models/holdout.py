"""Train/test splitting and evaluation of recommendations against held-out data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(*id_columns: str, one_in: int) -> Column:
    """Return whether the ids sum to a multiple of ``one_in``. The split is deterministic across runs and engines."""
    return F.expr(
        f"({' + '.join(f'pmod({column}, {one_in})' for column in id_columns)}) % {one_in} = 0"
    )


def train_test_split_views(
    views: DataFrame, one_in: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split views into training and held-out sets. Duplicates of a view always go to the same split."""
    is_test = is_held_out("basket_id", "item", one_in=one_in)
    return (
        views.filter(~is_test),
        views.filter(is_test).select("basket_id", "item").distinct(),
    )


def mark_hits(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add ``is_hit``: whether the recommended item appears in the basket's held-out views."""
    ground_truth = held_out.selectExpr("basket_id", "item", "true AS is_hit")
    return recommendations.join(ground_truth, ["basket_id", "item"], "left").fillna(
        False, ["is_hit"]
    )


def hit_report(held_out: DataFrame, **recommendations_by_model: DataFrame) -> DataFrame:
    """Return one row with ``n_held_out`` plus ``<name>_hits`` and ``<name>_recall`` for each named model."""
    for name, recommendations in recommendations_by_model.items():
        flagged = recommendations.selectExpr("basket_id", "item", f"true AS {name}")
        held_out = held_out.join(flagged, ["basket_id", "item"], "left")
    hit_exprs = [f"count({name}) AS {name}_hits" for name in recommendations_by_model]
    recall_exprs = [
        f"try_divide(count({name}), count(*)) AS {name}_recall"
        for name in recommendations_by_model
    ]
    return held_out.selectExpr("count(*) AS n_held_out", *hit_exprs, *recall_exprs)
