"""Deduplication, like/dislike extraction and data quality profiling for the ratings log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import lookup_join

HAS_IDS_CONDITION = "user_id IS NOT NULL AND movie_id IS NOT NULL"
LOWEST_RATING, HIGHEST_RATING = 1, 5
LIKED, DISLIKED = "rating >= 4", "rating <= 2"

_VALID_RATING_CONDITION = f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"

# Maps each load profile metric to the SQL predicate for the rows it counts.
_LOAD_CHECKS = {
    "n_rows": "true",
    "n_missing_id": f"NOT ({HAS_IDS_CONDITION})",
    "n_unrated": "rating IS NULL",
    "n_off_scale": f"NOT ({_VALID_RATING_CONDITION})",
    "n_undated": "rated_on IS NULL",
    "n_unknown_movie": "movie_id IS NOT NULL AND is_catalogued IS NULL",
    "n_late": "datediff(date(loaded_at), rated_on) > 1",
}


def latest_ratings(log: DataFrame, *, movie_first: bool = False) -> DataFrame:
    """Deduplicate by user and movie, keeping the latest ``rated_on``, then ``loaded_at``, then highest rating.

    Nulls rank lowest. The aggregate is order-independent and idempotent, so results can be merged again. Spark sorts
    each partition for it by user, or by movie if ``movie_first`` is set, so callers needing that order avoid a re-sort.
    """
    latest = F.max(F.struct("rated_on", "loaded_at", "rating")).alias("winner")
    keys = ("movie_id", "user_id") if movie_first else ("user_id", "movie_id")
    return (
        log.groupBy(*keys)
        .agg(latest)
        .select(
            "user_id",
            "movie_id",
            "winner.rating",
            "winner.rated_on",
            "winner.loaded_at",
        )
    )


def get_latest_ratings(log: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, rating`` per view: the latest valid rating (highest on ties), or null if none."""
    # Pack the date and rating into one number so that Spark uses a hash aggregate instead of a sort aggregate.
    sort_key = f"if({_VALID_RATING_CONDITION}, coalesce(unix_date(rated_on), {-(1 << 32)}) * 8 + rating, NULL)"
    return (
        log.filter(HAS_IDS_CONDITION)
        .groupBy("user_id", "movie_id")
        .agg(F.expr(f"int(pmod(max({sort_key}), 8)) AS rating"))
    )


def opinion_views(log: DataFrame) -> DataFrame:
    """Return views whose items encode opinions: ``+12`` for 4 or 5 stars on movie 12, ``-12`` for 1 or 2."""
    non_neutral = get_latest_ratings(log).filter(f"{LIKED} OR {DISLIKED}")
    return non_neutral.selectExpr(
        "user_id AS basket_id", f"if({LIKED}, '+', '-') || string(movie_id) AS item"
    )


def sort_opinions_by_movie(column: str) -> Column:
    """Sort an array of opinions by numeric movie ID rather than lexicographically."""
    keyed = F.expr(
        f"transform({column}, opinion -> struct(bigint(substring(opinion, 2)) AS movie_id, opinion))"
    )
    return F.sort_array(keyed)["opinion"]


def profile_loads(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Count total rows, rows failing each data quality check and exact duplicates per ``load_month``."""
    row_counts = log.groupBy(
        "movie_id", "user_id", "rating", "rated_on", "loaded_at"
    ).count()
    joined = lookup_join(
        row_counts,
        movies.selectExpr("movie_id", "true AS is_catalogued"),
        "movie_id",
        "left",
    )
    return joined.groupBy(F.expr("trunc(date(loaded_at), 'month') AS load_month")).agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in _LOAD_CHECKS.items()
        ),
        F.expr("sum(count - 1) AS n_copies"),
    )
