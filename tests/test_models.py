"""Test the models for leakage of held-out data, invariance to partitioning and behaviour on very small inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.models.holdout import is_held_out
from basketry.models.liking import most_viewed_movie, predict_likes
from basketry.models.neighbours import NeighbourModel
from basketry.operators import partitioning
from basketry.operators.ratings import get_latest_ratings
from basketry.plans.training import train_rating_predictor, train_taste_recommender
from basketry.queries import models_sql
from basketry.session import create_small_df
from basketry.sources.tables import read_table
from tests.support import (
    audiences,
    collect_as_dict,
    make_random_baskets,
    rows,
    run_sql,
    make_views_df,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def stars(data_dir):
    return {
        (user_id, movie_id): rating
        for user_id, movie_id, rating in run_sql(data_dir, models_sql.LATEST_RATINGS)[1]
    }


def group_pairs_into_baskets(pairs):
    baskets = {}
    for user_id, movie_id in pairs:
        baskets.setdefault(user_id, set()).add(movie_id)
    return baskets


def report(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/report").first()


def test_held_out_views_do_not_affect_recommendations(spark, tmp_path):
    views_df = make_views_df(spark, make_random_baskets(1, n_items=30))
    with_holdout_df = train_taste_recommender(views_df, str(tmp_path / "with"), 3)
    without_holdout_df = train_taste_recommender(
        views_df.filter("(basket_id + item) % 10 != 0"), str(tmp_path / "without"), 3
    )
    assert rows(with_holdout_df) == rows(without_holdout_df)


def test_recommend_returns_fewer_items_only_when_catalogue_is_exhausted(
    spark, either_join
):
    recommendations_df = NeighbourModel(
        make_views_df(spark, {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [4]})
    ).recommend(2)
    assert set(rows(recommendations_df, "basket_id", "place", "item")) == {
        (2, 1, 4),
        (3, 1, 1),
        (3, 2, 2),
    }


def test_partition_count_scales_with_votes_without_changing_recommendations_or_report(
    spark, monkeypatch, tmp_path
):
    views_df = make_views_df(
        spark,
        {
            basket_id: [basket_id % 9, 10 + basket_id % 4, 20 + basket_id % 5]
            for basket_id in range(100)
        },
    )
    expected = rows(train_taste_recommender(views_df, str(tmp_path / "few"), 3))
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    assert (
        NeighbourModel(views_df).recommend(3).rdd.getNumPartitions()
        == (300 * 11 + 100 * 3) / 200
    )
    assert (
        rows(train_taste_recommender(views_df, str(tmp_path / "many"), 3)) == expected
    )
    assert report(spark, tmp_path / "many") == report(spark, tmp_path / "few")


def test_held_out_ratings_do_not_affect_predictions(spark, data_root, tmp_path):
    ratings_df = read_table(spark, data_root / "sf0.001", "ratings")
    flipped_df = ratings_df.withColumn(
        "rating", F.expr("if((user_id + movie_id) % 10 = 0, 6 - rating, rating)")
    )
    original_predictions, flipped_predictions = (
        collect_as_dict(
            train_rating_predictor(df, str(tmp_path / name)),
            F.array("user_id", "movie_id"),
            "predicted",
        )
        for name, df in {"first": ratings_df, "second": flipped_df}.items()
    )
    assert original_predictions == pytest.approx(flipped_predictions)


def test_held_out_labels_do_not_affect_probabilities(spark, data_root):
    ratings_df = get_latest_ratings(read_table(spark, data_root / "sf0.001", "ratings"))
    target_movie_id = most_viewed_movie(ratings_df)
    held_out = is_held_out("user_id", one_in=5)
    flipped_df = ratings_df.withColumn(
        "rating",
        F.when(
            held_out & (ratings_df.movie_id == target_movie_id), 6 - ratings_df.rating
        ).otherwise(ratings_df.rating),
    )
    original_probabilities, flipped_probabilities = (
        collect_as_dict(
            predict_likes(df, target_movie_id, held_out), "user_id", "probability"
        )
        for df in (ratings_df, flipped_df)
    )
    assert original_probabilities == pytest.approx(flipped_probabilities)


def test_predict_likes_handles_single_class_and_no_features(spark):
    ratings_df = create_small_df(
        spark,
        [(1, 7, 5), (2, 7, 4), (5, 7, 1), (10, 7, None)],
        "user_id BIGINT, movie_id BIGINT, rating INT",
    )
    assert set(
        rows(predict_likes(ratings_df, 7, is_held_out("user_id", one_in=5)))
    ) == {(5, False, 0.75)}
