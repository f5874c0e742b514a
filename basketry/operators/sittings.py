"""Sessionization: split each user's views into short baskets separated by periods of inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sets import collect_canonical_set
from basketry.functions.times import duration_to_micros, timestamp_to_micros

DEFAULT_SESSION_GAP = timedelta(minutes=30)


def sittings(
    views: DataFrame,
    time_col: str,
    gap: timedelta = DEFAULT_SESSION_GAP,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Split each basket's views into sessions at gaps longer than ``gap`` in the TIMESTAMP_NTZ column ``time_col``.

    Returns ``basket_id, started_at, ended_at, items``. Sessions from a previous call, passed as ``earlier``,
    are retained, and are extended or merged where new views fall within ``gap`` of them.
    """
    if gap <= timedelta(0):
        raise ValueError(f"gap must be positive, not {gap}")
    # Views in the same gap-sized time bucket always belong to the same session. Pre-aggregating them reduces
    # even the most active basket to one row per bucket.
    time_bucket = timestamp_to_micros(time_col) - F.pmod(
        timestamp_to_micros(time_col), duration_to_micros(gap)
    )
    spans = _aggregate_spans(
        views.withColumns(
            {
                "part": time_bucket,
                "started_at": F.col(time_col),
                "ended_at": F.col(time_col),
            }
        )
    )
    if earlier is not None:
        spans = spans.unionByName(earlier)

    basket_window = Window.partitionBy("basket_id").orderBy("started_at")
    previous_end = F.max(timestamp_to_micros("ended_at")).over(
        basket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "follows_gap",
        timestamp_to_micros("started_at") - previous_end > duration_to_micros(gap),
    )
    sessionized = flagged.withColumn(
        "part", F.count_if("follows_gap").over(basket_window)
    )
    return _aggregate_spans(sessionized.withColumn("item", F.explode("items")))


def _aggregate_spans(views: DataFrame) -> DataFrame:
    """Aggregate views into one time span and item set per ``basket_id`` and ``part``."""
    spans = views.groupBy("basket_id", "part").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        collect_canonical_set("item").alias("items"),
    )
    return spans.drop("part")
