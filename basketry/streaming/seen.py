"""Compact deduplication state that stores every distinct row of a stream in a few bytes.

One state entry per row costs hundreds of bytes on the heap, or a lookup and a write on disk. Instead, rows are hashed
into buckets, and Spark's state store holds each bucket as one compressed Arrow table. A micro-batch reads and rewrites
only the buckets it affects. Rows are sent to and from buckets as serialized Arrow batches in the ``parcel`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Buckets should stay within a few million rows. Like the state partition count, this cannot change for an existing root.
STATE_BUCKETS = 2_048

_ROWS_PER_CHUNK = 400_000
# Spark limits Arrow batches by record count, and each serialized payload is one record, so payloads must be small.
_ROWS_PER_PARCEL = 128

# Receives all rows of a bucket that gained rows, with an `is_new` column, and returns the rows to emit.
BucketCallback = Callable[[pa.RecordBatch], pa.RecordBatch]


def apply_with_bucket_state(
    stream_df: DataFrame,
    by: Sequence[str],
    callback: BucketCallback,
    output_template: DataFrame,
    mode: str,
) -> DataFrame:
    """Apply ``callback`` to each bucket that gains rows in a batch. The result has the schema of ``output_template``.

    Rows are bucketed by the ``by`` columns. ``mode`` is the output mode of the stateful operator.
    """
    columns = stream_df.columns
    output_schema = output_template.schema.toNullable()
    input_arrow_schema = to_arrow_schema(stream_df.schema.toNullable())
    output_arrow_schema = to_arrow_schema(output_schema)

    def serialize_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            distinct_rows = chunk.group_by(
                chunk.column_names, use_threads=False
            ).aggregate([])
            rows = pa.concat_batches(distinct_rows.to_batches()).sort_by("_bucket")
            bucket_runs, rows = pc.run_end_encode(rows["_bucket"]), rows.select(
                columns
            ).cast(input_arrow_schema)
            slices = (
                rows.slice(start, stop - start)
                for start, stop in pairwise([0, *bucket_runs.run_ends.to_pylist()])
            )
            yield pa.record_batch(
                {"bucket": bucket_runs.values, "parcel": _serialize_batches(slices)}
            )

    def update_bucket_state(
        _: tuple[int], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        existing_rows = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else input_arrow_schema.empty_table()
        )
        rows = _add_is_new_flag(existing_rows, False)
        incoming_batches = (
            pa.ipc.read_record_batch(payload, input_arrow_schema)
            for pdf in pdfs
            for payload in pdf["parcel"]
        )
        for chunk in _iter_chunks(incoming_batches):
            grouped = pa.concat_tables([rows, _add_is_new_flag(chunk, True)]).group_by(
                columns, use_threads=False
            )
            rows = grouped.aggregate([("is_new", "all")]).rename_columns(
                [*columns, "is_new"]
            )
        if len(rows) > len(existing_rows):
            rows = pa.concat_batches(rows.to_batches())
            state.update((_serialize_compressed(rows.select(columns)),))
            output_rows = callback(rows).cast(output_arrow_schema)
            slices = (
                output_rows.slice(start, _ROWS_PER_PARCEL)
                for start in range(0, len(output_rows), _ROWS_PER_PARCEL)
            )
            yield pd.DataFrame({"parcel": _serialize_batches(slices)})

    def deserialize_output(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
        for chunk in _iter_chunks(
            pa.ipc.read_record_batch(payload, output_arrow_schema)
            for payload in payloads
        ):
            yield from chunk.to_batches()

    bucketed_df = stream_df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*by), F.lit(STATE_BUCKETS))
    )
    grouped_by_bucket = bucketed_df.mapInArrow(
        serialize_by_bucket, "bucket BIGINT, parcel BINARY"
    ).groupBy("bucket")
    serialized_df = grouped_by_bucket.applyInPandasWithState(
        update_bucket_state,
        "parcel BINARY",
        "rows BINARY",
        mode,
        GroupStateTimeout.NoTimeout,
    )
    return serialized_df.mapInArrow(deserialize_output, output_schema)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _add_is_new_flag(table: pa.Table, is_new: bool) -> pa.Table:
    return table.append_column(
        "is_new", pa.repeat(pa.scalar(is_new, pa.bool_()), len(table))
    )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> list[bytes]:
    return [batch.serialize().to_pybytes() for batch in batches]


def _serialize_compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
