"""Input loaders and output formatting helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from basketry.functions.sets import format_itemset
from basketry.operators.baskets import movie_views
from basketry.plans.ingest import restore_files
from basketry.sources.results import parse_candidates, parse_rules
from basketry.sources.tables import read_table
from basketry.storage.scratch import scratch_path

ITEMSET_COLUMNS = ("itemset", "k", "support_count", "support")
BASKET_COLUMNS = ("basket_id AS user_id", "items AS movies", "size(items) AS n_movies")

# Minimum confidence at which a published rule is considered actionable.
HIGH_CONFIDENCE_THRESHOLD = 0.8


def load_log_views(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Load the views from the ratings log, including any ``extra_columns``."""
    return movie_views(read_table(spark, data_dir, "ratings"), *extra_columns)


def load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct valid itemsets from the candidate files as ``itemset, k``."""
    return parse_candidates(read_table(spark, data_dir, "candidate_lines")).rows.select(
        "itemset", "k"
    )


def load_published_rules(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.0
) -> DataFrame:
    """Load the distinct valid rules with a confidence of at least ``min_confidence`` from the rule files."""
    rules = parse_rules(read_table(spark, data_dir, "rule_lines")).rows
    return rules.filter(rules.confidence >= min_confidence)


def materialize_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore a table of archived text to files in a scratch directory and return the directory path."""
    output_dir = scratch_path(spark, "files")
    restore_files(read_table(spark, data_dir, table), output_dir)
    return output_dir


def resolve_output_root(spark: SparkSession, output_root: str | None) -> str:
    """Return ``output_root``, falling back to a new scratch directory."""
    return output_root or scratch_path(spark, "output")


def select_flattened(df: DataFrame, *columns: str) -> DataFrame:
    """Select SQL expressions, formatting array columns as comma-separated strings."""
    selected = df.selectExpr(*columns)
    array_columns = [
        field.name for field in selected.schema if isinstance(field.dataType, ArrayType)
    ]
    return selected.withColumns({name: format_itemset(name) for name in array_columns})
