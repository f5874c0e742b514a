"""Streaming job that emits an offer as soon as a user's basket satisfies the antecedent of a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketry.functions.times import micros_to_timestamp, timestamp_to_micros
from basketry.operators.baskets import movie_views
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.rulebook import RuleBook
from basketry.session import first_value
from basketry.sources.tables import VIEW_SCHEMA
from basketry.storage.commits import Commit
from basketry.storage.scratch import stash
from basketry.streaming.job import CommittingJob, track_basket_changes

_VIEW_KEY = ["basket_id", "item"]
_OFFER_SCHEMA = f"{VIEW_SCHEMA}, fired_at TIMESTAMP_NTZ, confidence DOUBLE"
# Sentinel timestamp, in microseconds, for movies that a user viewed before the current batch.
_MIN_TIMESTAMP = -(2**62)


class RuleTriggers(CommittingJob):
    """Append the first rule firing for each user and consequent to the ``offers`` table.

    A rule fires when the last movie of its antecedent arrives, unless the user has already viewed the consequent.
    Rows should arrive in ``loaded_at`` order. A firing at a batch's maximum timestamp stays in the ``pending``
    table until event time advances, because the next batch may contain more rows with that timestamp.

    The state store holds each user's movies that appear in a rule, and a batch receives only its own users' state.
    Rules whose antecedent was satisfied before the batch were already evaluated, so sent offers are never read back.
    """

    output_mode = "update"

    def __init__(self, ratings: DataFrame, root: str, rules: DataFrame):
        self._rules = RuleBook(rules)
        views_df = movie_views(ratings, F.col("loaded_at").alias("time"))
        history_df = track_basket_changes(views_df, self._rules.items).drop("after")
        super().__init__(
            views_df.unionByName(history_df, allowMissingColumns=True), root
        )

    def result(self) -> DataFrame:
        """Return ``basket_id, item, fired_at, confidence`` for all offers, sent or pending."""
        return self.sent().union(self._pending())

    def sent(self) -> DataFrame:
        """Return the finalized offers, which later rows cannot change."""
        return self.store.read("offers", _OFFER_SCHEMA)

    def _pending(self) -> DataFrame:
        return self.store.read_latest("pending", _OFFER_SCHEMA)

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        # The batch belongs to the stream's own session, so observing it keeps the caller's session serializable.
        observation = Observation()
        staged_df = self._keep(
            batch_df.withColumn("time", timestamp_to_micros("time")).observe(
                observation, F.max("time").alias("now")
            )
        )
        # Only history rows have a null item. Unlike a filter on their array, this lets Parquet skip the view files.
        rules = self._rules
        history_df = staged_df.filter("item IS NULL")
        incoming_df = rules.relevant(staged_df).select(*_VIEW_KEY, "time")
        incoming_df = incoming_df.join(
            history_df.select("basket_id"), "basket_id", "left_semi"
        )
        prior_views_df = history_df.selectExpr(
            "basket_id",
            "explode(array_compact(before)) AS item",
            f"{_MIN_TIMESTAMP} AS time",
        )
        views_df = prior_views_df.unionByName(incoming_df)
        offers_df = self._due(
            stash(rules.first_firings(_get_earliest_views(views_df), _MIN_TIMESTAMP)),
            views_df,
        )

        max_event_time = observation.get["now"]
        is_final = (
            F.lit(False)
            if max_event_time is None
            else F.col("fired_at") < max_event_time
        )
        fired_at_ts = micros_to_timestamp("fired_at")
        commit.write(
            "offers", offers_df.filter(is_final).withColumn("fired_at", fired_at_ts)
        )
        commit.replace(
            "pending", offers_df.filter(~is_final).withColumn("fired_at", fired_at_ts)
        )

    def _due(self, firings_df: DataFrame, views_df: DataFrame) -> DataFrame:
        """Merge a batch's rule firings with the pending offers and return the resulting offers.

        A pending offer is dropped if its movie was viewed at or before its firing time. It is superseded by an
        earlier firing, or by a simultaneous one with higher confidence. Later rows cannot affect it, so scans skip
        nearly all of an ordered batch.
        """
        new_firings_df = firings_df.filter("NOT is_repeat").drop("is_repeat")
        pending = SizedTable.stored(
            self._pending().withColumn("fired_at", timestamp_to_micros("fired_at"))
        )
        if not pending.n_bytes:
            return new_firings_df.select(*pending.rows.columns)
        cutoff = first_value(pending.rows, F.max("fired_at"))
        viewed_df = _get_earliest_views(
            lookup_join(
                views_df.filter(F.col("time") <= cutoff),
                pending,
                _VIEW_KEY,
                "left_semi",
            )
        )
        unviewed_df = pending.rows.join(viewed_df, _VIEW_KEY, "left").filter(
            "coalesce(time > fired_at, true)"
        )
        valid_pending = SizedTable.of(unviewed_df.drop("time"))

        candidates_df = lookup_join(
            firings_df.filter(F.col("fired_at") <= cutoff),
            valid_pending,
            _VIEW_KEY,
            "left_semi",
        )
        candidates_df = candidates_df.drop("is_repeat").unionByName(valid_pending.rows)
        earliest_df = candidates_df.groupBy(*_VIEW_KEY).agg(
            F.expr("min(struct(fired_at, -confidence AS doubt)) AS first")
        )
        resolved_df = stash(
            earliest_df.selectExpr(
                *_VIEW_KEY, "first.fired_at", "-first.doubt AS confidence"
            )
        )
        return resolved_df.unionByName(
            lookup_join(new_firings_df, valid_pending, _VIEW_KEY, "left_anti")
        )


def _get_earliest_views(views_df: DataFrame) -> DataFrame:
    return views_df.groupBy(*_VIEW_KEY).agg(F.min("time").alias("time"))
