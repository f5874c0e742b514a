"""Queries that load, validate and convert rating exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import exports
from basketry.operators.baskets import union_views
from basketry.operators.ratings import HAS_IDS_CONDITION
from basketry.plans.ingest import convert_to_blocks, export_blocks, load_ratings
from basketry.queries.common import resolve_output_root, materialize_text_files
from basketry.sinks.tables import write_table
from basketry.sources.lines import read_numbered_lines
from basketry.sources.ratings import (
    RATING_COLUMNS,
    explode_blocks,
    parse_header_movie_id,
    parse_raw_lines,
)
from basketry.sources.tables import read_table
from basketry.storage.scratch import stash


def convert_raw_to_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rewrite the raw exports as files of movie blocks separated by blank lines, and return the blocks."""
    numbered_lines = convert_to_blocks(
        read_table(spark, data_dir, "raw_lines"),
        resolve_output_root(spark, output_root),
    )
    return exports.assemble_blocks(numbered_lines)


def export_rating_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the log as block files, one block per movie deduplicated by user, and return the written lines."""
    root = resolve_output_root(spark, output_root)
    export_blocks(read_table(spark, data_dir, "ratings"), root)
    rating_lines = read_numbered_lines(spark, root, with_blocks=True).filter(
        "line_text NOT IN ('', header)"
    )
    user_id = F.substring_index("line_text", ",", 1).cast("bigint").alias("user_id")
    return rating_lines.select(
        parse_header_movie_id(F.col("header")).alias("movie_id"),
        user_id,
        "line_text",
        "file_name",
        "block_no",
    )


def read_rating_blocks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the block files into a typed ratings table."""
    files = materialize_text_files(spark, data_dir, "rating_blocks")
    return load_ratings(
        spark, files, resolve_output_root(spark, output_root), "blocks", strict=strict
    )


def read_raw_ratings(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw exports into a typed ratings table. Each header applies to all lines until the next header."""
    files = materialize_text_files(spark, data_dir, "raw_lines")
    return load_ratings(
        spark, files, resolve_output_root(spark, output_root), "raw", strict=strict
    )


def quarantine_raw_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine malformed raw export lines with their location and error reason, so they need not fail a run."""
    malformed_lines = parse_raw_lines(read_table(spark, data_dir, "raw_lines")).faults
    return write_table(
        malformed_lines, f"{resolve_output_root(spark, output_root)}/quarantine"
    )


def validate_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each block."""
    return exports.validate_blocks(read_table(spark, data_dir, "rating_blocks"))


def combine_rating_sources(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the union of the log, raw exports and blocks, and count views by source for each user and movie."""
    sources = {
        "log": read_table(spark, data_dir, "ratings").filter(HAS_IDS_CONDITION),
        "raw": parse_raw_lines(read_table(spark, data_dir, "raw_lines")).ratings,
        "block": explode_blocks(read_table(spark, data_dir, "rating_blocks")),
    }
    tagged_dfs = (
        df.select(*RATING_COLUMNS, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    views = write_table(
        union_views(*tagged_dfs), f"{resolve_output_root(spark, output_root)}/views"
    )
    return views.groupBy("user_id", "movie_id").agg(
        *(F.count_if(views.source == name).alias(f"n_{name}") for name in sources)
    )


def block_support_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's support based on per-block line counts with its support based on distinct users."""
    valid_ratings = explode_blocks(read_table(spark, data_dir, "rating_blocks"))
    return exports.block_support_gap(stash(valid_ratings.drop("rating", "rated_on")))
