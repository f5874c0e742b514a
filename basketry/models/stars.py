"""Baseline rating prediction from user and movie biases (Koren, 2009)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.ratings import HIGHEST_RATING, LOWEST_RATING
from basketry.session import first_value


class BiasModel:
    """Baseline predictor ``rating = mean + movie bias + user bias``, fitted to ``user_id, movie_id, rating`` rows.

    Movie and user biases are fitted alternately, with one aggregation per step. ``shrinkage`` is a pseudo-count of
    zero-bias ratings, which regularizes the biases of users and movies with few ratings towards 0.
    """

    def __init__(
        self, ratings: DataFrame, shrinkage: float = 3.0, n_iterations: int = 2
    ):
        self.mean = first_value(
            ratings, F.avg("rating"), (LOWEST_RATING + HIGHEST_RATING) / 2
        )
        self._biases: dict[str, SizedTable] = {}
        for key in ("movie_id", "user_id") * n_iterations:
            self._biases.pop(key, None)
            bias = F.sum(F.col("rating") - F.col("predicted")) / (
                F.count("*") + shrinkage
            )
            self._biases[key] = SizedTable.of(
                self._unbounded(ratings).groupBy(key).agg(bias.alias("bias"))
            )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to the rating scale. Unknown users and movies have zero bias."""
        clipped = F.expr(
            f"least(greatest(predicted, {LOWEST_RATING}), {HIGHEST_RATING})"
        )
        return self._unbounded(pairs).withColumn("predicted", clipped)

    def error_report(self, predictions: DataFrame) -> DataFrame:
        """Return one row of ``n_rated, model_rmse, mean_rmse`` over the predictions with a non-null ``rating``."""
        return predictions.agg(
            F.count("rating").alias("n_rated"),
            F.sqrt(F.avg((F.col("rating") - F.col("predicted")) ** 2)).alias(
                "model_rmse"
            ),
            F.sqrt(F.avg((F.col("rating") - self.mean) ** 2)).alias("mean_rmse"),
        )

    def _unbounded(self, pairs: DataFrame) -> DataFrame:
        predictions = pairs.withColumn("predicted", F.lit(self.mean))
        for key, biases in self._biases.items():
            predictions = lookup_join(predictions, biases, key, "left")
            predictions = predictions.selectExpr(
                *pairs.columns, "predicted + coalesce(bias, 0) AS predicted"
            )
        return predictions
