"""Predict whether a user will like a target movie from their ratings of other movies."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ratings import DISLIKED, HIGHEST_RATING, LIKED, LOWEST_RATING
from basketry.storage.scratch import stash_with_aggregates

_NUM_HASHED_FEATURES = 1 << 14


def most_viewed_movie(ratings: DataFrame) -> int | None:
    """Return the id of the movie with the most rows in the `get_latest_ratings` output. Ties go to the lowest id."""
    top_movie = (
        ratings.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").first()
    )
    return top_movie.movie_id if top_movie else None


def predict_likes(
    ratings: DataFrame,
    movie_id: int | None,
    is_held_out: Column,
    l2_penalty: float = 20.0,
) -> DataFrame:
    """Return ``user_id, liked, probability`` for the held-out users who rated the movie.

    ``ratings`` is the output of `get_latest_ratings`. A logistic regression is trained on the remaining users who
    rated the movie. Its features are the other movies a user viewed, liked and disliked, and the user's rating bias.
    ``l2_penalty`` is relative to the summed loss, so regularization weakens as the training set grows.
    """
    examples = _build_examples(ratings, movie_id).withColumn("is_held_out", is_held_out)
    examples, n_training, n_liked = stash_with_aggregates(
        examples,
        F.expr("count_if(NOT is_held_out)"),
        F.expr("count_if(liked AND NOT is_held_out)"),
    )
    held_out = examples.filter("is_held_out")
    if n_liked in (0, n_training):
        return held_out.select(
            "user_id",
            "liked",
            F.lit((n_liked + 1) / (n_training + 2)).alias("probability"),
        )
    estimator = LogisticRegression(
        regParam=l2_penalty / n_training, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        examples.filter("NOT is_held_out").withColumn(
            "label", F.col("liked").cast("double")
        )
    )
    return model.transform(held_out).select(
        "user_id", "liked", vector_to_array("probability")[1].alias("probability")
    )


def _build_examples(ratings: DataFrame, movie_id: int | None) -> DataFrame:
    """Return ``user_id, liked, features`` for each user who rated the movie.

    The target movie's rating is excluded from the features to avoid label leakage.
    """
    flagged_ratings = ratings.withColumn(
        "is_target", F.col("movie_id") == F.lit(movie_id)
    )
    centered_rating = (
        f"if(is_target, NULL, rating - {(LOWEST_RATING + HIGHEST_RATING) // 2})"
    )
    movie_token = "if(is_target, NULL, string(movie_id))"
    preference_token = f"CASE WHEN {LIKED} THEN 'liked ' WHEN {DISLIKED} THEN 'disliked ' END || {movie_token}"
    user_profiles = flagged_ratings.groupBy("user_id").agg(
        F.expr(f"max(if(is_target, {LIKED}, NULL)) AS liked"),
        F.expr(
            f"concat(collect_list({movie_token}), collect_list({preference_token})) AS facts"
        ),
        F.expr(
            f"coalesce(sum({centered_rating}), 0) / (count({centered_rating}) + 1) AS generosity"
        ),
    )
    hashing_tf = HashingTF(
        inputCol="facts",
        outputCol="hashed",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["hashed", "generosity"], outputCol="features"
    )
    features = assembler.transform(
        hashing_tf.transform(user_profiles.filter("liked IS NOT NULL"))
    )
    return features.select(
        "user_id", "liked", F.col("features").alias("features", metadata={})
    )
