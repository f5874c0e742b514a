"""Validate and reformat rating exports before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, share
from basketry.functions.text import matches_pattern, parse_id, strip
from basketry.operators.joins import lookup_join
from basketry.sources.lines import CumulativeColumns
from basketry.sources.ratings import parse_header_movie_id


def validate_blocks(blocks: DataFrame) -> DataFrame:
    """Return ``file_name, block_no, status, n_lines, n_bad_users`` for each block, ignoring blank lines.

    The status is the first match among ``empty``, ``bad_header``, ``second_header``, ``no_ratings``,
    ``bad_user`` and ``ok``.
    """
    lines = blocks.select(
        "file_name",
        "block_no",
        F.posexplode(F.split("block_text", "\n")).alias("position", "line"),
    )
    line = F.col("line")
    is_nonblank = line != ""
    is_header = line.endswith(":")
    has_bad_user = (
        is_nonblank & ~is_header & parse_id(F.substring_index(line, ",", 1)).isNull()
    )
    block_stats = (
        lines.withColumn("line", strip("line"))
        .groupBy("file_name", "block_no")
        .agg(
            F.count_if(is_nonblank).alias("n_lines"),
            F.count_if(is_header).alias("n_headers"),
            F.count_if(has_bad_user).alias("n_bad_users"),
            F.min(F.when(is_nonblank, F.col("position"))).alias("first_line"),
            F.min(
                F.when(parse_header_movie_id(line).isNotNull(), F.col("position"))
            ).alias("first_sound_header"),
        )
    )
    status_expr = """CASE
        WHEN n_lines = 0 THEN 'empty'
        WHEN first_sound_header IS DISTINCT FROM first_line THEN 'bad_header'
        WHEN n_headers > 1 THEN 'second_header'
        WHEN n_lines = 1 THEN 'no_ratings'
        WHEN n_bad_users > 0 THEN 'bad_user'
        ELSE 'ok'
    END AS status"""
    return block_stats.selectExpr(
        "file_name", "block_no", status_expr, "n_lines", "n_bad_users"
    )


def number_blocks(lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line, block_no`` for the stripped, nonblank lines of raw exports.

    A block starts at a file's first nonblank line and at every header (digits and a colon). Block numbers start at 1.
    """
    nonblank_lines = lines.select(
        "file_name", "line_no", strip("line_text").alias("line")
    ).filter("line != ''")
    flagged = nonblank_lines.withColumn(
        "is_header",
        F.col("line").endswith(":") & matches_pattern(F.col("line"), "[0-9]+:"),
    )
    first_lines = flagged.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    block_starts = lookup_join(flagged, first_lines, "file_name").selectExpr(
        "file_name",
        "line_no",
        "line",
        "bigint(is_header OR line_no = first_line) AS block_no",
    )
    return CumulativeColumns(counted=("block_no",)).down_table(block_starts)


def assemble_blocks(numbered_lines: DataFrame) -> DataFrame:
    """Aggregate the output of `number_blocks` into ``file_name, block_no, n_lines, block_text``.

    Each block must fit in a single string value. Writing and reading block files doesn't require this step.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return numbered_lines.groupBy("file_name", "block_no").agg(
        F.count("*").alias("n_lines"),
        F.array_join(sorted_lines, "\n").alias("block_text"),
    )


def export_totals(ratings: DataFrame) -> DataFrame:
    """Return one row of exact counts, ``n_users, n_movies, n_views, n_blocks``, for ratings with block columns."""
    user_totals = ratings.agg(F.count_distinct("user_id").alias("n_users"))
    block_counts = ratings.groupBy("file_name", "block_no", "movie_id").count()
    block_totals = block_counts.selectExpr(
        "count(DISTINCT movie_id) AS n_movies",
        "sum(count) AS n_views",
        "count(DISTINCT file_name, block_no) AS n_blocks",
    )
    totals = user_totals.unionByName(block_totals, allowMissingColumns=True)
    return totals.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in totals.columns)
    )


def block_support_gap(
    ratings: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compare each movie's exact support with a naive estimate based on the line count of its longest block.

    The estimate is too high when a block has duplicate users and too low when a movie spans several blocks.
    ``verdict_differs`` flags the movies that the estimate would misclassify as frequent or infrequent.
    """
    n_users = ratings.select("user_id").distinct().count()
    block_counts = ratings.groupBy("movie_id", "file_name", "block_no").count()
    estimated_support = block_counts.groupBy("movie_id").agg(
        F.count("*").alias("n_blocks"),
        share(F.max("count"), n_users).alias("block_support"),
    )
    exact_support = ratings.groupBy("movie_id").agg(
        share(F.count_distinct("user_id"), n_users).alias("support")
    )
    is_misclassified = (F.col("block_support") > min_support) != (
        F.col("support") > min_support
    )
    return estimated_support.join(exact_support, "movie_id").withColumn(
        "verdict_differs", is_misclassified
    )
