"""Streaming jobs that maintain per-movie support: weekly from the rating log, and overall from block files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.measures import share
from basketry.operators.baskets import movie_views
from basketry.operators.joins import lookup_join
from basketry.operators.ranking import top_per_group
from basketry.session import first_value
from basketry.sources.ratings import ERROR_SCHEMA, parse_rating_scan
from basketry.sources.tables import RATING_SCHEMA
from basketry.storage.commits import Commit, MergeOnReadTable, make_sum_merge
from basketry.streaming.job import CommittingJob, deduplicate_stream


class AudienceCounts(CommittingJob):
    """Maintains exact distinct basket counts, per item and overall. The row with a null item is the overall total.

    The stream is deduplicated, so each micro-batch only adds its counts to the stored ones.
    """

    def __init__(self, views: DataFrame, root: str):
        super().__init__(_deduplicate_viewers(views), root)
        schema = f"{views.select('item').schema.toNullable().toDDL()}, n_baskets BIGINT"
        self._counts = MergeOnReadTable(
            self.store, "counts", schema, make_sum_merge("n_baskets")
        )

    def result(self) -> DataFrame:
        """Return the current counts as ``item, n_baskets``."""
        return self._counts.read()

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        self._counts.upsert(
            commit, batch_df.groupBy("item").agg(F.count("*").alias("n_baskets"))
        )


class WeeklyChart(CommittingJob):
    """Ranks the top movies by distinct users in each Monday-to-Sunday week of ``rated_on``.

    Spark's state store holds the counts and emits those that each micro-batch updated, however late the data is.
    Counts only increase, so a week's new ranking is the top N of its previous ranking and its updated counts.
    """

    output_mode = "update"

    def __init__(self, ratings: DataFrame, root: str, length: int = 10):
        weekly_views_df = movie_views(
            ratings.filter("rated_on IS NOT NULL"),
            F.trunc("rated_on", "week").alias("week_start"),
        )
        counts_df = (
            _deduplicate_viewers(weekly_views_df, "week_start")
            .groupBy("week_start", "item")
            .agg(F.count("*").alias("n_baskets"))
        )
        super().__init__(counts_df, root)
        self._length = length
        schema = (
            "week_start DATE, place INT, item BIGINT, n_baskets BIGINT, commit BIGINT"
        )
        self._charts = MergeOnReadTable(
            self.store, "charts", schema, _get_latest_rankings
        )

    def result(self) -> DataFrame:
        """Return the weekly rankings as ``week_start, place, item, n_baskets, support``."""
        support_expr = (
            "n_baskets / max(n_baskets) OVER (PARTITION BY week_start) AS support"
        )
        rankings_df = self._charts.read().selectExpr(
            "week_start", "place - 1 AS place", "item", "n_baskets", support_expr
        )
        return rankings_df.filter("item IS NOT NULL")

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        updates_df = self._keep(batch_df)
        existing_df = lookup_join(
            self._charts.read(),
            updates_df.select("week_start").distinct(),
            "week_start",
            "left_semi",
        )
        candidates_df = self._best(updates_df).unionByName(existing_df.drop("commit"))
        counts_df = candidates_df.groupBy("week_start", "item").agg(
            F.max("n_baskets").alias("n_baskets")
        )
        self._charts.upsert(
            commit,
            self._best(counts_df).withColumn(
                "commit", F.lit(commit.number).cast("bigint")
            ),
        )

    def _best(self, counts_df: DataFrame) -> DataFrame:
        """Return each week's top items, preceded by the null-item row with the week's total user count."""
        return top_per_group(
            counts_df, ["week_start"], [F.desc("n_baskets"), "item"], self._length + 1
        )


class BlockIngest(CommittingJob):
    """Appends the ratings from incoming block files to a table and incrementally updates each movie's support.

    The job runs two queries. The first parses the files and quarantines malformed lines. The second streams from
    the table and counts distinct users, so that no micro-batch has to reread earlier ratings.
    """

    def __init__(self, lines_df: DataFrame, root: str):
        super().__init__(lines_df, root)
        self._view_counts = MergeOnReadTable(
            self.store,
            "view_counts",
            "item BIGINT, n_views BIGINT",
            make_sum_merge("n_views"),
        )
        # Missing files are safe to ignore: a failed batch deletes its files, and its retry rewrites the same views.
        reader = self.spark.readStream.schema(RATING_SCHEMA).option(
            "ignoreMissingFiles", "true"
        )
        views = movie_views(reader.parquet(self.store.pattern("ratings")))
        self.audiences = AudienceCounts(views, f"{root}/audiences")

    def start_both(self, **trigger: Any) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the parsing and counting queries to run concurrently."""
        return self.start(**trigger), self.audiences.start(**trigger)

    def catch_up(self) -> None:
        """Parse and count all available input, then stop."""
        super().catch_up()
        self.audiences.catch_up()

    def ratings(self) -> DataFrame:
        """Return all valid ratings ingested so far."""
        return self.store.read("ratings", RATING_SCHEMA)

    def faults(self) -> DataFrame:
        """Return all parse errors recorded so far."""
        return self.store.read("faults", ERROR_SCHEMA)

    def result(self) -> DataFrame:
        """Return ``item, n_views, n_baskets, support`` for each movie."""
        counts_df = self.audiences.result()
        total_baskets = first_value(counts_df.filter("item IS NULL"), "n_baskets")
        return (
            self._view_counts.read()
            .join(counts_df, "item")
            .withColumn("support", share("n_baskets", total_baskets))
        )

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        parsed = parse_rating_scan(batch_df, "blocks")
        ratings = commit.write("ratings", parsed.ratings)
        commit.write("faults", parsed.faults)
        self._view_counts.upsert(
            commit,
            movie_views(ratings).groupBy("item").agg(F.count("*").alias("n_views")),
        )


def _deduplicate_viewers(views: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate views within each group, adding one null-item row per basket for the overall total."""
    return deduplicate_stream(
        views.selectExpr(*group_cols, "basket_id", "explode(array(item, NULL)) AS item")
    )


def _get_latest_rankings(versions: DataFrame) -> DataFrame:
    """Return the latest row for each week and rank. Rankings never shrink, so these rows form the current ranking."""
    latest_row = F.max(F.struct("commit", "item", "n_baskets")).alias("newest")
    latest_df = versions.groupBy("week_start", "place").agg(latest_row)
    return latest_df.select("week_start", "place", "newest.*").select(*versions.columns)
