"""Backfills for the streaming jobs. Stored data is replayed in several batches, restarting the job between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.queries.common import (
    BASKET_COLUMNS,
    ITEMSET_COLUMNS,
    HIGH_CONFIDENCE_THRESHOLD,
    select_flattened,
    load_candidates,
    resolve_output_root,
    load_published_rules,
)
from basketry.sources.tables import read_table
from basketry.streaming.audiences import BlockIngest, WeeklyChart
from basketry.streaming.baskets import DistinctViews, LiveBaskets
from basketry.streaming.inbox import replay_files, replay_log
from basketry.streaming.itemsets import TrackedItemsets, WindowItemsets
from basketry.streaming.job import StreamJob
from basketry.streaming.offers import RuleTriggers
from basketry.streaming.sessions import SessionBaskets


def stream_ingest_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest block files as they arrive, append their ratings to a table and update each movie's support."""
    job = replay_files(
        read_table(spark, data_dir, "rating_blocks"),
        BlockIngest,
        resolve_output_root(spark, output_root),
    )
    return job.result().selectExpr(
        "item AS movie_id", "n_views", "n_baskets AS n_users", "support"
    )


def stream_distinct_views(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the ratings stream so that each (user, movie) pair is emitted exactly once."""
    return _backfill(spark, data_dir, output_root, DistinctViews).selectExpr(
        "basket_id AS user_id", "item AS movie_id"
    )


def stream_baskets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally update each user's basket as ratings arrive."""
    return select_flattened(
        _backfill(spark, data_dir, output_root, LiveBaskets),
        *BASKET_COLUMNS,
        "last_rated_on",
    )


def stream_candidate_support(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally update the support of the candidate itemsets as ratings arrive."""
    job_factory = partial(TrackedItemsets, itemsets=load_candidates(spark, data_dir))
    return select_flattened(
        _backfill(spark, data_dir, output_root, job_factory), *ITEMSET_COLUMNS
    )


def stream_window_itemsets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the frequent itemsets over a 365-day sliding window as ratings arrive and expire."""
    return select_flattened(
        _backfill(spark, data_dir, output_root, WindowItemsets), *ITEMSET_COLUMNS
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the weekly top 10 movies by distinct user count, updating the ranking for late-arriving ratings."""
    rankings = _backfill(spark, data_dir, output_root, WeeklyChart)
    return rankings.selectExpr(
        "week_start", "place", "item AS movie_id", "n_baskets AS n_users", "support"
    )


def stream_session_baskets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sessionize the ratings stream at inactivity gaps of over 30 minutes and return one basket per session."""
    sessions = _backfill(spark, data_dir, output_root, SessionBaskets)
    user_column, *movie_columns = BASKET_COLUMNS
    return select_flattened(
        sessions, user_column, "started_at", "ended_at", *movie_columns
    )


def stream_rule_triggers(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    min_confidence: float = HIGH_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Emit a recommendation as soon as a user's basket contains the antecedent of a high-confidence published rule."""
    job_factory = partial(
        RuleTriggers, rules=load_published_rules(spark, data_dir, min_confidence)
    )
    recommendations = _backfill(spark, data_dir, output_root, job_factory)
    return recommendations.selectExpr(
        "basket_id AS user_id", "item AS movie_id", "fired_at", "confidence"
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None,
    make_job: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    return replay_log(
        read_table(spark, data_dir, "ratings"),
        make_job,
        resolve_output_root(spark, output_root),
    ).result()
