"""Skew-aware joins that keep tasks balanced when a join key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructField

from basketry.operators.partitioning import HotKeys, repartition_across_tasks
from basketry.storage.scratch import checkpoint_with_aggregates

BROADCAST_BYTES = 64 << 20
TILE_ROWS = 1_024

_FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """The lookup side of a join, usually small, with an upper bound on its size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, max_rows: int | None = None) -> SizedTable:
        """Checkpoint ``df`` and measure its size, unless ``max_rows`` already proves it small enough to broadcast."""
        if max_rows is not None and not _variable_fields(df):
            bounded = cls(df, max_rows * _fixed_bytes(df))
            if bounded.fits_broadcast:
                return bounded
        return cls(*checkpoint_with_aggregates(df, total_bytes(df)))

    @classmethod
    def stored(cls, df: DataFrame) -> SizedTable:
        """Measure a DataFrame that is cheap to rescan, such as a Parquet table, without checkpointing it."""
        return cls(df, df.agg(total_bytes(df)).first()[0])

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def select(self, *columns: str) -> SizedTable:
        """Select a subset of the columns, each given as ``name`` or ``name AS alias``."""
        return SizedTable(self.rows.selectExpr(*columns), self.n_bytes)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in a hash table, in bytes."""
    variable_sizes = [
        F.coalesce(_variable_bytes(field), F.lit(0)) for field in _variable_fields(df)
    ]
    return F.coalesce(F.sum(sum(variable_sizes, F.lit(_fixed_bytes(df)))), F.lit(0))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join large, possibly skewed ``facts`` to a ``lookup`` table that is usually small.

    The lookup table is broadcast if it is small enough; otherwise both sides are shuffled and the hot keys of
    ``facts`` are salted. ``how`` may be any join type that drops unmatched lookup rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sized_lookup = lookup if isinstance(lookup, SizedTable) else SizedTable.of(lookup)
    if sized_lookup.fits_broadcast:
        return facts.join(F.broadcast(sized_lookup.rows), keys, how)
    return salted_join(facts, sized_lookup.rows, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``facts`` and replicates only their rows in ``lookup``.

    Pass precomputed ``hot`` keys to skip the scan of ``facts`` that detects them.
    """
    if hot is None:
        hot = HotKeys(facts, keys)
    if not hot:
        return facts.join(lookup, keys, how)
    scalar_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    # Include the partition ID because hashing values alone would give exact duplicates the same salt.
    salted = hot.attach(facts).withColumn(
        "_salt", hot.part_of(F.spark_partition_id(), *scalar_cols)
    )
    replicated = hot.attach(lookup).withColumn("_salt", hot.every_part())
    return (
        salted.drop(hot.COLUMN)
        .join(replicated.drop(hot.COLUMN), [*keys, "_salt"], how)
        .drop("_salt")
    )


def self_join_within_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, max_group_size: float = math.inf
) -> DataFrame:
    """Self-join on ``keys``, returning ``keys, low, high`` for each pair of distinct ``value_col`` values.

    Use this when the pairs themselves are the output, as in candidate generation. Large groups are split into
    tiles that are joined in separate tasks. ``df`` must have no duplicates. It is scanned three times, or
    twice if ``max_group_size``, an upper bound on the size of any group, is small.
    """
    hot = HotKeys(df, list(keys), TILE_ROWS, max_load=max_group_size)
    tiled = hot.attach(df)
    tile_id = hot.part_of(value_col)
    all_tile_ids = hot.every_part()
    left = tiled.select(
        *keys,
        F.col(value_col).alias("low"),
        tile_id.alias("_row"),
        all_tile_ids.alias("_column"),
    )
    right = tiled.select(
        *keys,
        F.col(value_col).alias("high"),
        all_tile_ids.alias("_row"),
        tile_id.alias("_column"),
    )
    join_keys = [*keys, "_row", "_column"]
    joined = repartition_across_tasks(left, *join_keys).join(
        repartition_across_tasks(right, *join_keys).hint("merge"), join_keys
    )
    return joined.filter("low < high").select(*keys, "low", "high")


def _fixed_bytes(df: DataFrame) -> int:
    return _FIELD_BYTES * (len(df.columns) + 2)


def _variable_fields(df: DataFrame) -> list[StructField]:
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, BinaryType, StringType))
    ]


def _variable_bytes(field: StructField) -> Column:
    if not isinstance(field.dataType, ArrayType):
        return F.octet_length(field.name).cast("bigint")
    array_bytes = (F.array_size(field.name).cast("bigint") + 2) * _FIELD_BYTES
    if isinstance(field.dataType.elementType, StringType):
        return array_bytes + F.octet_length(F.array_join(field.name, ""))
    return array_bytes
