"""Shared operator helpers for keying, materializing, sampling, deduplicating and batch-processing rows.

Filtering decisions are computed on narrow tables that identify each row by a hash *key* and are then joined back,
so the text is not shuffled to compute them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.kernels.arrays import SLICE_BYTES, iter_slices
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.ranking import top_per_group
from basketry.sinks.tables import write_table
from basketry.storage.scratch import stash

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``translate`` is slow, so pure ASCII strings use ``lower`` as a fast path."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(*columns: str) -> Column:
    """Return a 64-bit hash key of the given columns. Unlike a row number, it is stable across retries."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("key")


def document_key() -> Column:
    """Return a document's hash key, computed from ``doc_id`` and ``text``."""
    return row_key("doc_id", "text")


def wrapped(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and append ``columns``."""
    return rows.select(F.struct("*").alias("row"), *columns)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize rows as a new table, in scratch storage by default, and clean up the upstream shuffle files.

    This limits a multi-step job's disk usage to that of its largest step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized = write_table(rows, path) if path else stash(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialized


def store_with_size(rows: DataFrame) -> SizedTable:
    """Materialize a lookup table with `store` and record its size, which determines whether it can be broadcast."""
    return SizedTable.stored(store(rows))


def deduplicate_groups(rows: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Drop the rows listed in ``members`` (``key, chosen``), keeping one copy of each chosen row.

    ``members`` must have one row per copy. Only chosen rows with multiple copies are shuffled.
    """
    duplicate_keys = (
        members.groupBy("key", "chosen")
        .count()
        .filter("NOT chosen OR count > 1")
        .select("key", "chosen")
    )
    duplicate_keys = store_with_size(duplicate_keys)
    keyed = wrapped(rows, key)
    deduped = lookup_join(keyed, duplicate_keys, "key", "left_anti")
    chosen_keys = SizedTable.stored(duplicate_keys.rows.filter("chosen"))
    if chosen_keys.n_bytes:
        deduped = deduped.unionByName(
            lookup_join(keyed, chosen_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def bounded_sample(
    rows: DataFrame, size: int, id_columns: Sequence[str], by: Column | None = None
) -> DataFrame:
    """Sample up to ``size`` rows, overall or per value of ``by``, taking the lowest hashes of ``id_columns``.

    Each id is sampled at most once, so duplicates don't affect the result. Rows are prefiltered by hash, so little
    more than the distinct hashes and the sample itself is shuffled. Scans the input twice.
    """
    unit_hash = (F.xxhash64(F.lit("sample"), *id_columns) / 2.0**64 + 0.5).alias("draw")
    oversample_size = 1.1 * size + 100
    if by is None:
        candidates = wrapped(rows, unit_hash).filter(
            F.col("draw") * rows.select(unit_hash).distinct().count() <= oversample_size
        )
        return (
            candidates.dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(size)
            .select("row.*")
        )
    hashed = wrapped(rows, F.xxhash64(by).alias("stratum"), unit_hash)
    stratum_counts = (
        hashed.select("stratum", "draw").distinct().groupBy("stratum").count()
    )
    candidates = lookup_join(hashed, stratum_counts, "stratum").filter(
        F.col("draw") * F.col("count") <= oversample_size
    )
    return top_per_group(
        candidates.dropDuplicates(["stratum", "draw"]), ["stratum"], ["draw"], size
    ).select("row.*")


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices that each hold about ``slice_bytes`` of the ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in iter_slices(batch["text"], slice_bytes)
            )

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the text column, after cleaning it with `clean_text`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in iter_slices(texts))

    return F.arrow_udf(process_batches, return_type)(clean_text(text))
