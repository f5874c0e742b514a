"""Streaming support counts for a fixed list of movie itemsets and for the frequent itemsets in a sliding window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, check_min_support
from basketry.functions.times import duration_to_micros, timestamp_to_micros
from basketry.operators.baskets import members, movie_views, with_support
from basketry.operators.counting import ItemsetCounter
from basketry.operators.joins import SizedTable
from basketry.operators.mining import frequent_itemsets
from basketry.session import first_value, create_small_df
from basketry.sources.tables import ITEMSET_SCHEMA, VIEW_SCHEMA
from basketry.storage.commits import Commit, MergeOnReadTable, make_sum_merge
from basketry.streaming.job import CommittingJob, track_basket_changes

_DAY_MICROS = duration_to_micros(timedelta(days=1))


class TrackedItemsets(CommittingJob):
    """Maintain exact support for a fixed list of distinct itemsets. Changing the list requires a new root.

    The state store holds each user's tracked movies. Each micro-batch counts the itemsets in the baskets it
    changed, before and after the change, and stores the delta.
    Every basket contains the empty itemset, so its count is the number of users.
    """

    output_mode = "update"

    def __init__(self, ratings: DataFrame, root: str, itemsets: DataFrame):
        self._counter = ItemsetCounter(itemsets)
        super().__init__(
            track_basket_changes(
                movie_views(ratings), SizedTable.of(members(self._counter.sets))
            ),
            root,
        )
        schema = "itemset ARRAY<BIGINT>, k INT, support_count BIGINT"
        self._counts = MergeOnReadTable(
            self.store, "counts", schema, make_sum_merge("support_count")
        )

    def result(self) -> DataFrame:
        """Return ``itemset, k, support_count, n_baskets, support`` for itemsets found in at least one basket."""
        counts_df = self._counts.read()
        return with_support(
            counts_df.filter("k > 0"),
            first_value(counts_df.filter("k = 0"), "support_count"),
        )

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        changes_df = self._keep(batch_df)
        signed_df = changes_df.selectExpr(
            "basket_id", "stack(2, 1, after, -1, before) AS (sign, items)"
        )
        counts_df = self._counter.count(signed_df, per="sign")
        deltas_df = counts_df.selectExpr(
            "itemset", "k", "sign * support_count AS support_count"
        )
        new_baskets_df = changes_df.filter(F.size("before") == 0).selectExpr(
            "before", "0", "1L"
        )
        self._counts.upsert(
            commit,
            self._counts.merge(deltas_df.union(new_baskets_df)).filter(
                "support_count > 0"
            ),
        )


class WindowItemsets(CommittingJob):
    """Maintain the frequent itemsets over ratings loaded within ``length`` of the latest rating.

    Each micro-batch appends its views as a *segment* and compacts the current day's segments into it. A segment
    expires when its latest row leaves the window. Expiry can change any count, so each batch re-mines the window.
    """

    _VIEWS_SCHEMA = f"{VIEW_SCHEMA}, loaded_at TIMESTAMP_NTZ"
    # Per segment: commit ID, stream time before that commit, and latest row timestamp. Times are in microseconds.
    _SEGMENTS_SCHEMA = "number BIGINT, opened BIGINT, newest BIGINT"

    def __init__(
        self,
        ratings: DataFrame,
        root: str,
        length: timedelta = timedelta(days=365),
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        check_min_support(min_support)
        super().__init__(movie_views(ratings, "loaded_at"), root)
        self._length = duration_to_micros(length)
        self._min_support = min_support
        self._written: set[int] = set()

    def result(self) -> DataFrame:
        """Return the frequent itemsets in the current window."""
        return self.store.read_latest("itemsets", ITEMSET_SCHEMA)

    def views(self) -> DataFrame:
        """Return ``basket_id, item, loaded_at`` for the views in the current window."""
        segments = self._segments()
        return _get_latest_views(
            self._recent(
                self._read(segments),
                max((segment.newest for segment in segments), default=0),
            )
        )

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        segments = self._segments()
        incoming_df = self._keep(_get_latest_views(batch_df))
        timestamps = [
            first_value(incoming_df, F.max(timestamp_to_micros("loaded_at")), None),
            *(segment.newest for segment in segments),
        ]
        window_end = max((ts for ts in timestamps if ts is not None), default=0)
        active_segments = [
            segment
            for segment in segments
            if segment.newest > window_end - self._length
        ]
        segments_to_compact = [
            segment
            for segment in active_segments
            if segment.opened // _DAY_MICROS == window_end // _DAY_MICROS
        ]
        retained_segments = [
            segment for segment in active_segments if segment not in segments_to_compact
        ]

        new_segment_df = commit.write(
            "views",
            _get_latest_views(
                self._recent(
                    incoming_df.unionByName(self._read(segments_to_compact)), window_end
                )
            ),
        )
        latest_ts = first_value(
            new_segment_df, F.max(timestamp_to_micros("loaded_at")), None
        )
        manifest = (
            retained_segments
            if latest_ts is None
            else [
                *retained_segments,
                (commit.number, max(timestamps[1:], default=0), latest_ts),
            ]
        )
        commit.replace(
            "segments", create_small_df(self.spark, manifest, self._SEGMENTS_SCHEMA)
        )
        window_df = self._recent(self._read(retained_segments), window_end).unionByName(
            new_segment_df
        )
        commit.replace("itemsets", frequent_itemsets(window_df, self._min_support))
        # Delete segments that the last committed batch no longer references; neither readers nor retries need them.
        for commit_id in self._written - {segment.number for segment in segments}:
            self.store.forget(commit_id, "views")
        self._written = {commit.number, *(segment.number for segment in segments)}

    def _segments(self) -> list[Row]:
        return self.store.read_latest("segments", self._SEGMENTS_SCHEMA).collect()

    def _read(self, segments: list[Row]) -> DataFrame:
        return self.store.read(
            "views", self._VIEWS_SCHEMA, [segment.number for segment in segments]
        )

    def _recent(self, views_df: DataFrame, window_end: int) -> DataFrame:
        return views_df.filter(
            timestamp_to_micros("loaded_at") > window_end - self._length
        )


def _get_latest_views(views_df: DataFrame) -> DataFrame:
    return views_df.groupBy("basket_id", "item").agg(
        F.max("loaded_at").alias("loaded_at")
    )
