"""Sittings, stored as the stream completes them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.times import duration_to_micros, timestamp_to_micros
from basketry.operators.baskets import movie_views
from basketry.operators.sittings import DEFAULT_SESSION_GAP, sittings
from basketry.storage.commits import Commit
from basketry.storage.scratch import stash_with_aggregates
from basketry.streaming.job import CommittingJob

_SCHEMA = "basket_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, items ARRAY<BIGINT>"


class SessionBaskets(CommittingJob):
    """Cuts each user's ratings wherever more than ``gap`` passes between two values of ``loaded_at``.

    A session is appended to the table ``closed`` once the stream has moved on too far for it to grow.
    Until then it is in the small table ``open``, where it can be read too; a session window would keep
    it hidden. Rows should arrive in order of ``loaded_at``, give or take ``lateness``. A later one is not
    dropped, but cannot join a session that has closed.
    """

    def __init__(
        self,
        ratings: DataFrame,
        root: str,
        gap: timedelta = DEFAULT_SESSION_GAP,
        lateness: timedelta = timedelta(0),
    ):
        super().__init__(movie_views(ratings, "loaded_at"), root)
        self._gap, self._lateness = gap, lateness

    def result(self) -> DataFrame:
        """``basket_id, started_at, ended_at, items`` for all sessions, closed or open."""
        return self.store.read("closed", _SCHEMA).union(
            self.store.read_latest("open", _SCHEMA)
        )

    def _apply(self, batch: DataFrame, commit: Commit) -> None:
        sessions = sittings(
            batch,
            "loaded_at",
            self._gap,
            earlier=self.store.read_latest("open", _SCHEMA),
        )
        sessions, now = stash_with_aggregates(
            sessions, F.max(timestamp_to_micros("ended_at"))
        )
        is_closed = timestamp_to_micros("ended_at") < (now or 0) - duration_to_micros(
            self._gap + self._lateness
        )
        commit.write("closed", sessions.filter(is_closed))
        commit.replace("open", sessions.filter(~is_closed))
