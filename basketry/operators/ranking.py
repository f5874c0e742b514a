"""Per-group and global ranking without shuffling a whole group or dataset to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.storage.scratch import checkpoint


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``place``.

    Spark pushes a limit on ``row_number`` down to each map task, so a large group
    shuffles only ``limit`` rows per task.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def add_global_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global rank in ``place``, using a range-partitioned sort and cumulative partition sizes."""
    # The low 33 bits of monotonically_increasing_id() are the 0-based row index within the partition.
    indexed = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() % shiftleft(1L, 33) AS _offset",
    )
    indexed = checkpoint(indexed)
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    start_ranks = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    rank_expr = f"array({', '.join(f'{start}L' for start in start_ranks)})[_range] + _offset AS place"
    return indexed.selectExpr(*df.columns, rank_expr)
