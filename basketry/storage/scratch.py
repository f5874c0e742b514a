"""Materialize intermediate results to shared storage, so that they are computed once and survive executor loss."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from basketry.sinks.tables import write_table
from basketry.storage.folders import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as
    the process lives.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="basketry-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope.get() or checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in the ``with`` block on exit. Its DataFrames must not be used afterwards."""
    checkpoint_dir = Folder(spark, checkpoint_folder(spark))
    with checkpoint_dir.staging() as staging_name:
        token = _scope.set(checkpoint_dir / staging_name)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for results, which are small relative to the input."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a scratch Parquet table.

    Best for large data, since Parquet is compressed and supports pruning, and for long loops: unlike a checkpoint,
    a table does not inherit size estimates, which would otherwise multiply with every join.
    """
    return write_table(df, scratch_path(df.sparkSession, "table"))


def checkpoint_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the result of `checkpoint`, followed by numeric or boolean aggregates computed in the same pass."""
    metric_names = [f"value_{index}" for index in range(len(aggregates))]
    observed_df = df.observe(
        "measures", *(agg.alias(name) for agg, name in zip(aggregates, metric_names))
    )
    checkpointed_df = checkpoint(observed_df)
    # Avoid Observation: in Spark 4.1 it leaves the session unserializable, which breaks MLlib models.
    metrics = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
    return checkpointed_df, *(metrics[name] for name in metric_names)


def stash_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the result of `stash`, followed by aggregates computed over it."""
    materialized_df = stash(df)
    return materialized_df, *materialized_df.agg(*aggregates).first()
