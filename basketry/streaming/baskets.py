"""Streaming jobs that maintain views and baskets. They use Spark's state store, so batch cost scales with the updated state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.sets import collect_canonical_set
from basketry.operators.baskets import movie_views
from basketry.sources.tables import VIEW_SCHEMA
from basketry.storage.commits import Commit, MergeOnReadTable
from basketry.storage.folders import Folder
from basketry.streaming.job import CommittingJob, StreamJob, deduplicate_stream


class DistinctViews(StreamJob):
    """Write views, deduplicated by user and movie, as Parquet to the ``feed`` directory under the root."""

    def __init__(self, ratings: DataFrame, root: str):
        super().__init__(deduplicate_stream(movie_views(ratings)), root)

    def result(self) -> DataFrame:
        """Return ``basket_id, item`` for all views emitted so far."""
        root_dir = Folder(self.spark, self.root)
        return self.spark.read.schema(VIEW_SCHEMA).parquet(
            *([root_dir / "feed"] if root_dir.holds("feed") else [])
        )

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").option(
            "path", f"{self.root}/feed"
        )


class LiveBaskets(CommittingJob):
    """Maintain one basket per user. Baskets never expire, and each micro-batch upserts only those it affects."""

    output_mode = "update"

    def __init__(self, ratings: DataFrame, root: str):
        views_by_user = movie_views(ratings, "rated_on").groupBy("basket_id")
        baskets_df = views_by_user.agg(
            collect_canonical_set("item").alias("items"),
            F.max("rated_on").alias("last_rated_on"),
        )
        super().__init__(baskets_df, root)
        schema = "basket_id BIGINT, items ARRAY<BIGINT>, last_rated_on DATE"
        self._baskets = MergeOnReadTable(
            self.store, "baskets", schema, _get_latest_baskets
        )

    def result(self) -> DataFrame:
        """Return ``basket_id, items, last_rated_on`` for each user."""
        return self._baskets.read()

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        self._baskets.upsert(commit, batch_df)


def _get_latest_baskets(versions: DataFrame) -> DataFrame:
    """Return the latest version of each basket. Items are never removed, so the largest version is the latest."""
    agg_exprs = F.max_by("items", F.size("items")).alias("items"), F.max(
        "last_rated_on"
    ).alias("last_rated_on")
    return versions.groupBy("basket_id").agg(*agg_exprs)
