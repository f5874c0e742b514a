"""Parsers for rating exports: text files with a header per movie, followed by the users who viewed it.

::

    7321:
    88,4,2024-05-17
    140,2024-05-18
    907

A line that ends in a colon is a header. Any other line is ``user``, ``user,date`` or ``user,rating,date`` and
belongs to the closest preceding header. In the ``raw`` layout a header applies until the next header or the end
of the file; in the ``blocks`` layout an empty line also ends its scope. A line is kept if its movie and user ids
are both valid. An invalid rating or date is set to null.

Both layouts are read line by line, so the lines of one movie may span any number of input splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import MalformedInputError
from basketry.functions.text import (
    PADDING_CHARS,
    parse_date,
    parse_id,
    parse_rating,
    strip,
)
from basketry.sources.lines import Paths, CumulativeColumns, scan_lines

Layout = Literal["blocks", "raw"]
LAYOUTS = ("blocks", "raw")
RATING_COLUMNS = ("movie_id", "user_id", "rating", "rated_on")
ERROR_SCHEMA = (
    "file_name STRING, line_no BIGINT, reason STRING, dropped BOOLEAN, line_text STRING"
)

# Sentinel that is forward-filled after an invalid header or the end of a block. Parsed ids are never negative.
_INVALID_MOVIE_ID = -1
_IS_MOVIE_MISSING = f"coalesce(heading, {_INVALID_MOVIE_ID}) = {_INVALID_MOVIE_ID}"


@dataclass(frozen=True)
class ParsedRatings:
    """Parsed lines of rating exports, each with the movie id from its header."""

    lines: DataFrame
    layout: Layout

    @property
    def kept(self) -> DataFrame:
        """The valid ratings, with their source ``file_name`` and ``block_no``."""
        valid_df = self.lines.filter(
            f"user_id IS NOT NULL AND heading > {_INVALID_MOVIE_ID}"
        )
        return valid_df.withColumnRenamed("heading", "movie_id").select(
            "file_name", "block_no", *RATING_COLUMNS
        )

    @property
    def ratings(self) -> DataFrame:
        """The valid ratings as ``movie_id, user_id, rating, rated_on``, including duplicates."""
        return self.kept.select(*RATING_COLUMNS)

    @property
    def faults(self) -> DataFrame:
        """The parse errors as ``file_name, line_no, reason, dropped, line_text``, one row per malformed line.

        The reason is the first match among ``bad_header``, ``no_movie``, ``bad_user``, ``bad_rating``
        and ``bad_date``. The last two don't drop the line.
        """
        flagged_df = self.lines.withColumn(
            "reason",
            F.expr(f"if(is_view AND {_IS_MOVIE_MISSING}, 'no_movie', own_fault)"),
        )
        return flagged_df.filter("reason IS NOT NULL").selectExpr(
            "file_name",
            "line_no",
            "reason",
            "reason NOT IN ('bad_rating', 'bad_date') AS dropped",
            "line_text",
        )

    def require_sound(self) -> ParsedRatings:
        """Raise `MalformedInputError` if a line would be dropped or a block has more than one header."""
        errors_df = self.faults.filter("dropped").select(
            "file_name", "line_no", "reason"
        )
        if self.layout == "blocks":
            headers_by_block = self.lines.filter("is_header").groupBy(
                "file_name", "block_no"
            )
            blocks_df = headers_by_block.agg(
                F.count("*").alias("n_headers"), F.max("line_no").alias("last_header")
            )
            multi_header_df = blocks_df.filter("n_headers > 1")
            errors_df = errors_df.union(
                multi_header_df.selectExpr(
                    "file_name", "last_header", "'second_header'"
                )
            )
        if error := errors_df.first():
            raise MalformedInputError(
                f"{error.reason} in line {error.line_no} of {error.file_name}"
            )
        return self


def read_rating_files(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    *,
    strict: bool = False,
    ids_only: bool = False,
    unwanted: str = "false",
) -> ParsedRatings:
    """Read rating exports in either layout.

    In ``strict`` mode, fail on lines that would otherwise be dropped. With ``ids_only``, ratings and dates
    are neither parsed nor validated, which is sufficient for mining and much faster. ``unwanted`` is a SQL
    predicate on ``heading`` (the movie id) and ``user_id`` matching ratings that the caller will filter out.
    Most of those are then never materialized; parse errors are still reported in full.
    """
    if not paths:
        raise ValueError("at least one input path is needed")
    parsed = parse_rating_scan(
        scan_lines(spark, paths), layout, ids_only=ids_only, unwanted=unwanted
    )
    return parsed.require_sound() if strict else parsed


def parse_rating_scan(
    scan_df: DataFrame,
    layout: Layout,
    *,
    ids_only: bool = False,
    unwanted: str = "false",
) -> ParsedRatings:
    """Parse the rows of a line scan in a single pass, without shuffling them."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    is_block_end = "line_text = ''" if layout == "blocks" else "false"
    parsed_df = _parse_lines(scan_df, ids_only).withColumns(
        {
            "heading": F.expr(f"if({is_block_end}, {_INVALID_MOVIE_ID}, heading)"),
            "line_no": F.expr("1L"),
            "block_no": F.expr(f"bigint({is_block_end})"),
        }
    )
    cumulative = CumulativeColumns(
        carried=("heading",), counted=("line_no", "block_no")
    )
    text_if_invalid = F.expr(
        f"if(own_fault IS NOT NULL OR {_IS_MOVIE_MISSING}, line_text, NULL)"
    )
    lines_df = cumulative.within_splits(parsed_df).withColumn(
        "line_text", text_if_invalid
    )
    return ParsedRatings(
        cumulative.across_splits(
            lines_df, f"is_view AND line_text IS NULL AND ({unwanted})"
        ),
        layout,
    )


def parse_raw_lines(lines_df: DataFrame) -> ParsedRatings:
    """Parse raw exports stored as a table of ``file_name, line_no, line_text``."""
    filled_df = CumulativeColumns(carried=("heading",)).down_table(
        _parse_lines(lines_df)
    )
    return ParsedRatings(filled_df.withColumn("block_no", F.expr("0L")), "raw")


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode each ``block_text`` into one row per rating, preserving the other columns."""
    other_cols = [name for name in blocks_df.columns if name != "block_text"]
    # Split before every header, so that only the first line of a section can be a header.
    header_lookahead = f"\n(?=[^\n]*:[{PADDING_CHARS}]*(?:\n|\\z))"
    sections_df = blocks_df.select(
        *other_cols, F.explode(F.split("block_text", header_lookahead)).alias("section")
    )
    movie_id = parse_header_movie_id(strip(F.substring_index("section", "\n", 1)))
    valid_sections_df = sections_df.withColumn("movie_id", movie_id).filter(
        "movie_id IS NOT NULL"
    )
    lines_df = valid_sections_df.select(
        *other_cols, "movie_id", F.explode(F.split("section", "\n")).alias("line_text")
    )
    return (
        _parse_lines(lines_df)
        .filter("user_id IS NOT NULL")
        .select(*other_cols, *RATING_COLUMNS)
    )


def parse_header_movie_id(line: Column) -> Column:
    """Return the movie id from a stripped line, or null if the line is not a valid header."""
    return F.when(line.endswith(":"), parse_id(F.left(line, F.length(line) - 1)))


def _parse_lines(lines_df: DataFrame, ids_only: bool = False) -> DataFrame:
    """Parse each line independently. ``heading`` is set on header lines only and is not yet forward-filled."""
    fields_expr = (
        "CAST(NULL AS ARRAY<STRING>)"
        if ids_only
        else "if(is_view, split(line, ',', 4), NULL)"
    )
    fields_df = (
        lines_df.withColumn("line", strip("line_text"))
        .selectExpr(
            "*",
            "endswith(line, ':') AS is_header",
            "line != '' AND NOT endswith(line, ':') AS is_view",
        )
        .selectExpr(
            "*",
            "if(is_view, substring_index(line, ',', 1), NULL) AS user_field",
            f"{fields_expr} AS fields",
        )
        .selectExpr(
            "*",
            "if(array_size(fields) > 2, get(fields, 1), NULL) AS rating_field",
            "coalesce(get(fields, 2), get(fields, 1)) AS date_field",
        )
    )
    parsed_df = fields_df.withColumns(
        {
            "header_id": parse_header_movie_id(F.col("line")),
            "user_id": parse_id(F.col("user_field")),
            "rating": parse_rating(F.col("rating_field")),
            "rated_on": parse_date(F.col("date_field")),
        }
    )
    return parsed_df.selectExpr(
        *lines_df.columns,
        "is_header",
        "is_view",
        "user_id",
        "rating",
        "rated_on",
        f"if(is_header, coalesce(header_id, {_INVALID_MOVIE_ID}), NULL) AS heading",
        """CASE
            WHEN is_header AND header_id IS NULL THEN 'bad_header'
            WHEN is_view AND user_id IS NULL THEN 'bad_user'
            WHEN rating_field IS NOT NULL AND rating IS NULL THEN 'bad_rating'
            WHEN date_field IS NOT NULL AND rated_on IS NULL THEN 'bad_date'
        END AS own_fault""",
    )
