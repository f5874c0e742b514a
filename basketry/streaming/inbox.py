"""Streaming file sources for an inbox directory, and backfill helpers that replay stored data through a job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.times import timestamp_to_micros
from basketry.plans.ingest import restore_files
from basketry.session import first_value
from basketry.sources.lines import TEXT_OPTIONS, add_line_metadata
from basketry.sources.tables import RATING_LOG_SCHEMA
from basketry.storage.commits import CommitLog
from basketry.storage.folders import Folder
from basketry.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def rating_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream ratings log rows from the Parquet files under ``inbox``, including subdirectories."""
    return (
        spark.readStream.schema(RATING_LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
    )


def line_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream lines from the text files under ``inbox``, including subdirectories, in the format of `scan_lines`."""
    return add_line_metadata(spark.readStream.options(**TEXT_OPTIONS).text(inbox))


def replay_log(
    log_df: DataFrame,
    job_factory: Callable[[DataFrame, str], Job],
    root: str,
    n_loads: int = 3,
) -> Job:
    """Backfill a job from the ratings log, partitioned by ``loaded_at`` into loads of roughly equal size.

    The job stops after each load and restarts from its checkpoint for the next. Calling this again with the
    same root resumes an interrupted backfill and is a no-op for a completed one.
    """

    def write_loads(path: str) -> None:
        quantiles = [index / n_loads for index in range(1, n_loads + 1)]
        upper_bounds = first_value(
            log_df,
            F.percentile_approx(timestamp_to_micros("loaded_at"), quantiles, 100),
            [],
        )
        load_id = sum(
            (
                (timestamp_to_micros("loaded_at") > bound).cast("int")
                for bound in upper_bounds[:-1]
            ),
            F.lit(0),
        )
        log_df.withColumn("load", load_id).write.partitionBy("load").parquet(path)

    return _replay(log_df.sparkSession, root, write_loads, rating_stream, job_factory)


def replay_files(
    records_df: DataFrame,
    job_factory: Callable[[DataFrame, str], Job],
    root: str,
    n_loads: int = 3,
) -> Job:
    """Backfill a job from text files archived in a table, hash-partitioned into loads by file name."""
    path_in_load = F.expr(
        f"concat('load-', pmod(xxhash64(file_name), {n_loads}), '/', file_name)"
    )
    write_loads = partial(
        restore_files, records_df.withColumn("file_name", path_in_load)
    )
    return _replay(records_df.sparkSession, root, write_loads, line_stream, job_factory)


def _replay(
    spark: SparkSession,
    root: str,
    write_loads: Callable[[str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job_factory: Callable[[DataFrame, str], Job],
) -> Job:
    """Stage one directory per load unless already staged, then move each pending load to the inbox and process it."""
    root_dir = Folder(spark, root)
    inbox = Folder(spark, f"{root}/inbox")
    backlog = CommitLog(spark, f"{root}/backlog")
    if not backlog.holds(0):
        with backlog.commit(0) as commit:
            write_loads(f"{commit.path}/loads")
    inbox.create()
    job = job_factory(read_stream(spark, inbox.path), root_dir / "job")
    if inbox.names():
        job.catch_up()
    pending_path = backlog.path(0, "loads").removeprefix(root_dir / "")
    for load_name in sorted(root_dir.names(pending_path), key=len):
        root_dir.publish(f"{pending_path}/{load_name}", f"inbox/{load_name}")
        job.catch_up()
    return job
