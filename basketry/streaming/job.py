"""Base classes and helpers for streaming jobs: query startup, catch-up runs and exactly-once micro-batch commits."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketry.operators.joins import SizedTable, lookup_join
from basketry.storage.commits import Commit, CommitLog
from basketry.storage.scratch import scratch_path, scratch_scope
from basketry.streaming.seen import apply_with_bucket_state

# Views are never evicted from state. Spark's default state store would keep several versions of them on the heap.
_STATE_STORE_SETTINGS = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "rocksdb.boundedMemoryUsage": "true",
        # Tracking the row count would add a lookup to every write.
        "rocksdb.trackTotalNumberOfRows": "false",
    }.items()
}
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query with a root directory and a result that can be read at any time."""

    def __init__(self, stream_df: DataFrame, root: str):
        self.spark = stream_df.sparkSession
        self.root = root
        self._stream = stream_df

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all completed micro-batches."""

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start the query with a trigger, such as ``processingTime="5 minutes"``.

        State is stored on disk in RocksDB unless the session or an existing checkpoint specifies another provider.
        """
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger_options)
        )
        with _state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, configured with the job's sink."""


class CommittingJob(StreamJob):
    """A job that writes each micro-batch as one commit, keyed by batch ID.

    Spark can replay the last batch after a restart. Writes are idempotent: a committed batch is not written again.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, root: str):
        super().__init__(stream_df, root)
        self.store = CommitLog(self.spark, root)

    @abstractmethod
    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write a micro-batch's changes to the commit."""

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit_once
        )

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.holds(batch_id + 1):
            raise RuntimeError(
                f"the checkpoint in {self.root} is behind its tables; new rows would be skipped"
            )
        if self.store.holds(batch_id):
            # Stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.store.commit(batch_id) as commit:
            self._apply(batch_df, commit)

    def _keep(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch and read it back in the job's own session, where adaptive query execution can apply."""
        path = scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    There is no watermark because a duplicate may arrive years later. Rows are partially deduplicated before the
    shuffle, so a heavily duplicated row does not cause skew.
    """
    return apply_with_bucket_state(
        stream_df, stream_df.columns, _filter_new_rows, stream_df, "append"
    )


def track_basket_changes(views: DataFrame, tracked_items: SizedTable) -> DataFrame:
    """Emit ``basket_id, before, after`` for baskets that gain items in a batch, using the state store in update mode.

    Items not in ``tracked_items`` may collapse to a single null, which saves state while still counting the basket.
    """
    views = views.select("basket_id", "item")
    if tracked_items.fits_broadcast:
        joined_df = lookup_join(
            views, tracked_items.select("item", "item AS watched"), "item", "left"
        )
        views = joined_df.selectExpr("basket_id", "watched AS item")
    output_template = views.selectExpr(
        "basket_id", "array(item) AS before", "array(item) AS after"
    )
    return apply_with_bucket_state(
        views, ["basket_id"], _get_changed_baskets, output_template, "update"
    )


def _get_changed_baskets(views: pa.RecordBatch) -> pa.RecordBatch:
    changed_ids = views["basket_id"].filter(views["is_new"])
    views = views.filter(pc.is_in(views["basket_id"], changed_ids)).sort_by("basket_id")
    basket_runs = pc.run_end_encode(views["basket_id"])
    is_existing = ~views["is_new"].to_numpy(zero_copy_only=False)
    offsets = np.append(np.int32(0), basket_runs.run_ends)
    before = pa.ListArray.from_arrays(
        np.int32(np.append(0, np.cumsum(is_existing))[offsets]),
        views["item"].filter(is_existing),
    )
    after = pa.ListArray.from_arrays(offsets, views["item"])
    return pa.record_batch(
        {"basket_id": basket_runs.values, "before": before, "after": after}
    )


def _filter_new_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.drop_columns("is_new").filter(rows["is_new"])


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries started in this context keep a copy."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
