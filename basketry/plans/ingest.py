"""Ingestion jobs that restore, reformat and load text files into tables for mining."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.operators.exports import number_blocks
from basketry.operators.joins import lookup_join
from basketry.operators.ratings import HIGHEST_RATING, LOWEST_RATING, latest_ratings
from basketry.session import first_value
from basketry.sinks import files
from basketry.sinks.tables import write_table
from basketry.sources.lines import PIECE_FORMAT, Paths
from basketry.sources.ratings import Layout, read_rating_files
from basketry.sources.results import ParseResult
from basketry.sources.tables import RATING_SCHEMA
from basketry.storage.folders import REJECTED_ROWS_PATH, Folder
from basketry.storage.scratch import stash

LINES_PER_PIECE = 2_000_000

_HIGHEST_ID = 10**18 - 1
# An export hashes movies into this many buckets, each of which is split into part files independently.
_EXPORT_SERIES = 8
# Large enough to amortize the per-row key overhead, and small enough to keep record batches small.
_LINES_PER_ROW = 16


def set_aside(rejects: DataFrame, output_root: str) -> None:
    """Write a job's rejected rows to a quarantine table under its output root."""
    rejects.write.parquet(f"{output_root}/{REJECTED_ROWS_PATH}")


def load_ratings(
    spark: SparkSession,
    paths: Paths,
    output_root: str,
    layout: Layout,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load export files into the typed ``ratings`` table under an empty root, quarantining malformed lines."""
    Folder(spark, output_root).require_empty()
    parsed = read_rating_files(spark, paths, layout, strict=strict)
    set_aside(parsed.faults, output_root)
    return write_table(
        parsed.ratings.to(StructType.fromDDL(RATING_SCHEMA)), f"{output_root}/ratings"
    )


def quarantine_rejected_lines(parsed: ParseResult, output_root: str) -> DataFrame:
    """Quarantine the rejected lines of result files and return the successfully parsed rows."""
    set_aside(parsed.rejects, output_root)
    return parsed.rows


def convert_to_blocks(
    lines: DataFrame, output_root: str, part_bytes: int | None = None
) -> DataFrame:
    """Write raw ``file_name, line_no, line_text`` rows to an empty root, separating blocks with a blank line.

    Each source file becomes a directory of the same name, with part files that sort in order. A part contains whole
    blocks, so it can be read independently, and exceeds ``part_bytes`` only if it is a single block. Lines are stripped
    and blank ones dropped, but none are validated. ``_SUCCESS`` is written last. Returns the output of `number_blocks`.
    """
    Folder(lines.sparkSession, output_root).require_empty()
    numbered = stash(number_blocks(lines))
    _write_blocks(numbered, output_root, part_bytes)
    return numbered


def export_blocks(
    log: DataFrame, output_root: str, part_bytes: int | None = None
) -> None:
    """Write the ratings log to an empty root as block files, split into parts as in `convert_to_blocks`.

    Each movie gets one block, with a line for each user's latest rating, in no guaranteed order. Rows with IDs the
    format cannot represent are dropped. The rating value is omitted if it is out of range or has no date.
    """
    Folder(log.sparkSession, output_root).require_empty()
    exportable = log.filter(
        F.col("user_id").between(0, _HIGHEST_ID)
        & F.col("movie_id").between(0, _HIGHEST_ID)
    )
    rating_expr = f"if(rated_on IS NOT NULL AND rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}, rating, NULL)"
    line_expr = f"concat_ws(',', user_id, {rating_expr}, rated_on) AS line"
    lines = latest_ratings(exportable, movie_first=True).selectExpr(
        "movie_id AS block_no", "user_id AS line_no", line_expr
    )
    body_lines = stash(_concat_block_lines(lines))
    headers = (
        body_lines.select("block_no")
        .distinct()
        .selectExpr("block_no", "-1L", "concat(block_no, ':')")
    )
    bucket_name = F.expr(
        f"concat('ratings_', pmod(xxhash64(block_no), {_EXPORT_SERIES}))"
    )
    _write_blocks(
        body_lines.union(headers).withColumn("file_name", bucket_name),
        output_root,
        part_bytes,
    )


def restore_files(records: DataFrame, output_root: str) -> None:
    """Restore the original text files from an archive table with one line or one block per row.

    A file too large for one task continues in numbered parts in the same directory. Block records are split on block
    boundaries. Parts made from line records must be read together, so that this library's readers treat them as one
    file. Rows with a ``run_id`` are written under a partition directory such as ``run_id=17``.
    """
    Folder(records.sparkSession, output_root).require_empty()
    if "run_id" in records.columns:
        records = records.withColumn(
            "file_name", F.expr("concat('run_id=', run_id, '/', file_name)")
        )
    if "block_text" in records.columns:
        blocks = records.selectExpr(
            "file_name", "block_no", r"concat(block_text, '\n') AS text"
        )
        blocks = blocks.withColumn("n_bytes", F.octet_length("text") + 1)
        if first_value(blocks, F.sum("n_bytes")) <= files.PART_BYTES:
            with_part = blocks.withColumn("part", F.lit(0))
        else:
            with_part = lookup_join(
                blocks,
                files.assign_block_parts(blocks).filter("part > 0"),
                ["file_name", "block_no"],
                "left",
            )
        with_part = with_part.withColumnRenamed("block_no", "position")
    else:
        part_expr = f"(line_no - 1) DIV {LINES_PER_PIECE} AS part"
        with_part = records.selectExpr(
            "file_name", "line_no AS position", "line_text AS text", part_expr
        )
    output_name = F.when(
        F.col("part") > 0, F.format_string(PIECE_FORMAT, "file_name", "part")
    ).otherwise(F.col("file_name"))
    files.write_files(
        with_part.select(output_name.alias("file_name"), "position", "text"),
        output_root,
    )


def _concat_block_lines(lines: DataFrame) -> DataFrame:
    """Concatenate a block's ``block_no, line_no, line`` rows within each partition, keeping each chunk's first number.

    A single task has to sort a whole file. With one row per short line, it would sort several times the text's size.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_ends = pc.run_end_encode(batch["block_no"]).run_ends.to_numpy()
            offsets = np.union1d(
                block_ends, np.arange(0, len(batch), _LINES_PER_ROW)
            ).astype(np.int32)
            chunks = pa.ListArray.from_arrays(offsets, batch["line"])
            newline = pa.scalar("\n", batch["line"].type)
            yield batch.drop_columns("line").take(offsets[:-1]).append_column(
                "line", pc.binary_join(chunks, newline)
            )

    return lines.sortWithinPartitions("block_no").mapInArrow(
        concat_lines, "block_no BIGINT, line_no BIGINT, line STRING"
    )


def _write_blocks(lines: DataFrame, output_root: str, part_bytes: int | None) -> None:
    """Write ``file_name, block_no, line_no, line`` rows as part files, with one directory per ``file_name``."""
    block_keys = ["file_name", "block_no"]
    block_aggs = (F.sum(F.octet_length("line") + 1) + 1).alias("n_bytes"), F.min(
        "line_no"
    ).alias("first_line")
    blocks = stash(lines.groupBy(*block_keys).agg(*block_aggs))
    is_first_in_part = F.expr(
        "block_no = min(block_no) OVER (PARTITION BY file_name, part)"
    )
    parts = files.assign_block_parts(blocks, part_bytes).withColumn(
        "opens_part", is_first_in_part
    )
    records = lookup_join(
        lines, parts.join(blocks.drop("n_bytes"), block_keys), block_keys
    ).selectExpr(
        "concat(file_name, '/part-', lpad(part, 10, '0')) AS file_name",
        "struct(block_no, line_no) AS position",
        r"if(line_no = first_line AND NOT opens_part, concat('\n', line), line) AS text",
    )
    files.write_files(records, output_root, first_value(blocks, F.sum("n_bytes")))
    Folder(lines.sparkSession, output_root).touch("_SUCCESS")
