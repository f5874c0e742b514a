"""Repartitioning and key salting helpers that balance load across tasks and mitigate data skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from basketry.storage.scratch import checkpoint_with_aggregates

ROWS_PER_TASK = 2_000_000

_MOST_HOT_KEYS = 100_000


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_across_tasks(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all tasks. Use when rows cost far more to process than their size suggests."""
    return rows.repartition(_get_partition_count(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition rows, scaling the partition count with ``n_rows``, the current or expected row count.

    This bounds the per-task memory of a subsequent aggregation or join on ``keys``. Otherwise, each task would hold
    a whole input split, and then a fraction of all rows fixed by the session's shuffle partition count.
    """
    return rows.repartition(
        max(get_task_slots(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)), *keys
    )


def deal(
    rows: DataFrame, number: Column | str, *keys: str, min_tasks: int = 0
) -> GroupedData:
    """Group rows by ``keys`` and assign groups to partitions round-robin by ``number``, a function of the keys.

    This distributes a few equally sized groups evenly, whereas hash collisions would leave some tasks idle.
    The partition ID is the last column of the grouping key. Raise ``min_tasks`` to keep task size bounded.
    """
    n_partitions = max(_get_partition_count(rows.sparkSession), min_tasks)
    assigned = rows.withColumn("task", F.pmod(number, F.lit(n_partitions)).cast("int"))
    return assigned.repartitionById(n_partitions, "task").groupBy(*keys, "task")


class HotKeys:
    """Detects keys with too much load for one task and computes the number of salt buckets each needs.

    Only the 100,000 hottest keys are salted, which bounds the broadcast size. Any other key accounts for
    a negligible share of the load and is left unsalted.

    Args:
        rows: The input DataFrame, which is scanned once.
        keys: The key columns.
        load_per_bucket: Target load per salt bucket. Defaults to ``ROWS_PER_TASK``.
        load: Each row's contribution to the load of its key. Defaults to 1.
        max_load: A known upper bound on any key's load. If it rules out hot keys, the scan is skipped.
    """

    COLUMN = "_parts"

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        load_per_bucket: int | None = None,
        load: Column | None = None,
        max_load: float = math.inf,
    ):
        self._keys, self._n_hot = keys, 0
        load_per_bucket = load_per_bucket or ROWS_PER_TASK
        if max_load <= load_per_bucket:
            return
        key_load = F.count("*") if load is None else F.sum(load)
        bucket_counts = rows.groupBy(*keys).agg(
            F.ceil(key_load / load_per_bucket).alias(self.COLUMN)
        )
        hot_keys = (
            bucket_counts.filter(F.col(self.COLUMN) > 1)
            .orderBy(F.desc(self.COLUMN))
            .limit(_MOST_HOT_KEYS)
        )
        self._hot, self._n_hot = checkpoint_with_aggregates(hot_keys, F.count("*"))

    def __len__(self) -> int:
        return self._n_hot

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the salt bucket count for each row's key, as required by `part_of` and `every_part`."""
        if not self._n_hot:
            return rows.withColumn(self.COLUMN, F.lit(1).cast("bigint"))
        hot_keys = self._hot.select(
            F.struct(*self._keys).alias("_hot_key"), self.COLUMN
        )
        # Struct comparison is null-safe. Null keys never match in a join, but an outer join still needs them salted.
        joined = rows.join(
            F.broadcast(hot_keys), F.struct(*self._keys) == F.col("_hot_key"), "left"
        )
        return joined.drop("_hot_key").fillna(1, [self.COLUMN])

    def part_of(self, *columns: Column | str) -> Column:
        """Return the row's salt bucket, based on a hash of ``columns``."""
        return F.pmod(F.xxhash64(*columns), self.COLUMN)

    def every_part(self) -> Column:
        """Return a generator expression that replicates a row once per salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(self.COLUMN) - 1))


def _get_partition_count(spark: SparkSession) -> int:
    """Return the smallest multiple of the task slot count that exceeds ``spark.sql.shuffle.partitions``.

    If the two were equal, Spark would optimize away a repartition that follows an aggregation on the
    same key, and then coalesce that aggregation's partitions by size.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return get_task_slots(spark) * (shuffle_partitions // get_task_slots(spark) + 1)
