"""Line-based text readers, and cumulative columns computed without sending a whole file to one task.

A cumulative column is either forward-filled (``carried``: the last non-null value so far) or a running sum
(``counted``). It is first computed within each chunk of a file. One summary row per chunk then supplies the
offsets from the preceding chunks. For a file scan the chunks are its input splits, so lines are never shuffled;
for a table of numbered lines they are ranges of line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from basketry.kernels.splits import scan_splits
from basketry.operators.joins import lookup_join
from basketry.storage.folders import Folder
from basketry.storage.scratch import stash

LINES_PER_CHUNK = 1 << 17

# A file too large for one writer continues in `<name>.piece-000001`, `<name>.piece-000002` and so on.
PIECE_FORMAT = "%s.piece-%06d"
_PIECE_SUFFIX = r"\.piece-[0-9]{6,}\z"

# Split on line feeds only: a carriage return is whitespace to strip, not a line separator.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

Paths = str | Sequence[str]


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, globs or directory trees as one ``file_name, split_start, line_text`` row per line."""
    paths = [paths] if isinstance(paths, str) else [str(path) for path in paths]
    return add_line_metadata(spark.read.options(**TEXT_OPTIONS).text(paths))


def add_line_metadata(text: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to the schema of `scan_lines`."""
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_numbered_lines(
    spark: SparkSession, root: str, *, with_blocks: bool = False
) -> DataFrame:
    """Read a file or directory tree as ``file_name, line_no, line_text``, with names relative to the directory.

    ``with_blocks`` adds ``block_no``, which starts at 1 and increments at each empty line, and ``header``, the most
    recent line that ends in a colon.
    """
    if not Folder(spark, root).holds(""):
        raise FileNotFoundError(f"{root} is neither a file nor a folder")
    scan_df = scan_lines(spark, root)
    cumulative = CumulativeColumns(counted=("line_no",))
    extra_cols = []
    if with_blocks:
        block_exprs = (
            "bigint(line_text = '') AS n_breaks",
            "if(endswith(line_text, ':'), line_text, NULL) AS header",
        )
        scan_df = scan_df.selectExpr("*", *block_exprs)
        extra_cols = ["n_breaks + 1 AS block_no", "header"]
        cumulative = CumulativeColumns(
            carried=("header",), counted=("line_no", "n_breaks")
        )
    lines_df = cumulative.across_splits(
        cumulative.within_splits(scan_df.withColumn("line_no", F.expr("1L")))
    )
    subpath_expr = f"substring(parse_url(file_name, 'PATH'), {len(Folder(spark, root).uri_path()) + 2})"
    relative_path_expr = (
        f"coalesce(nullif({subpath_expr}, ''), substring_index(file_name, '/', -1))"
    )
    file_name_expr = (
        f"url_decode(replace({relative_path_expr}, '+', '%2B')) AS file_name"
    )
    return lines_df.selectExpr(file_name_expr, "line_no", "line_text", *extra_cols)


@dataclass(frozen=True)
class CumulativeColumns:
    """Columns to forward-fill (``carried``) or sum (``counted``). Sums take non-null, non-negative BIGINT columns."""

    carried: tuple[str, ...] = ()
    counted: tuple[str, ...] = ()

    def down_table(self, lines_df: DataFrame) -> DataFrame:
        """Compute the cumulative columns per ``file_name`` in ``line_no`` order. The input need not be sorted."""
        chunked_df = lines_df.withColumn(
            "chunk", F.expr(f"line_no DIV {LINES_PER_CHUNK}")
        )
        keys = ["file_name", "chunk"]
        chunk_window = (
            Window.partitionBy(*keys)
            .orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partial_df = chunked_df.withColumns(self._over(chunk_window))
        summary_df = chunked_df.groupBy(*keys).agg(
            *(
                F.expr(f"max_by({name}, if({name} IS NULL, NULL, line_no)) AS {name}")
                for name in self.carried
            ),
            *(F.sum(name).alias(name) for name in self.counted),
        )
        return self._add_earlier(
            partial_df.join(self._earlier(summary_df, "chunk", "chunk"), keys)
        ).drop("chunk")

    def within_splits(self, scan_df: DataFrame) -> DataFrame:
        """Compute the cumulative columns within each split of a scan (phase 1). Must run before any shuffle."""
        fill_cols, sum_cols = self.carried, self.counted
        value_cols = [*fill_cols, *sum_cols]

        # An iterator UDF receives a task's rows in order, and only its arguments are serialized out of the JVM.
        @F.arrow_udf(
            scan_df.selectExpr(*value_cols, "true AS is_last").schema.toNullable()
        )
        def accumulate_partition(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            return scan_splits(batches, fill_cols, sum_cols)

        keyed_df = scan_df.withColumn("split", F.xxhash64("file_name", "split_start"))
        partial_df = keyed_df.withColumn(
            "running", accumulate_partition.asNondeterministic()("split", *value_cols)
        )
        return partial_df.select(
            *(name for name in keyed_df.columns if name not in value_cols), "running.*"
        )

    def across_splits(self, lines_df: DataFrame, unwanted: str = "false") -> DataFrame:
        """Propagate the cumulative columns across splits (phase 2). ``counted`` must include ``line_no``.

        The lines are materialized first, since a second scan might produce different split boundaries. Only the
        first line of each split stores the file name. Lines matching the predicate ``unwanted`` are filtered out
        before the write, except for the first and last line of each split, which the offsets are computed from.
        """
        origin = F.expr("if(line_no = 1, struct(file_name, split_start), NULL)")
        is_boundary = "line_no = 1 OR is_last"
        lines_df = lines_df.filter(f"{is_boundary} OR ({unwanted}) IS NOT TRUE")
        lines_df = stash(
            lines_df.withColumn("origin", origin).drop("file_name", "split_start")
        )
        summary_df = (
            lines_df.filter(is_boundary)
            .groupBy("split")
            .agg(
                *(F.max_by(name, "line_no").alias(name) for name in self.carried),
                *(F.max(name).alias(name) for name in (*self.counted, "origin")),
            )
        )
        summary_df = summary_df.withColumn(
            "file_name", F.regexp_replace("origin.file_name", _PIECE_SUFFIX, "")
        )
        offsets_df = self._earlier(
            summary_df, "split", F.length("origin.file_name"), "origin"
        )
        return self._add_earlier(
            lookup_join(lines_df.drop("origin", "is_last"), offsets_df, "split")
        )

    def _over(self, window: WindowSpec) -> dict[str, Column]:
        return {
            **{
                name: F.last(name, ignorenulls=True).over(window)
                for name in self.carried
            },
            **{name: F.sum(name).over(window) for name in self.counted},
        }

    def _earlier(
        self, summary_df: DataFrame, chunk_col: str, *order: Column | str
    ) -> DataFrame:
        """Return each chunk's offsets: the cumulative values over all preceding chunks of the same file."""
        preceding_window = (
            Window.partitionBy("file_name")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols = [
            expr.alias(f"earlier_{name}")
            for name, expr in self._over(preceding_window).items()
        ]
        return summary_df.select("file_name", chunk_col, *offset_cols)

    def _add_earlier(self, lines_df: DataFrame) -> DataFrame:
        adjusted_cols = {
            **{name: F.coalesce(name, f"earlier_{name}") for name in self.carried},
            **{
                name: F.expr(f"{name} + coalesce(earlier_{name}, 0)")
                for name in self.counted
            },
        }
        return lines_df.withColumns(adjusted_cols).drop(
            *(f"earlier_{name}" for name in adjusted_cols)
        )
