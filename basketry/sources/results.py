"""Readers for the text formats that mining runs read and write.

==========  ===============================
baskets     ``user<TAB>a,b,c``
candidates  ``a,b,c``
itemsets    ``a,b,c<TAB>support``
rules       ``[a, b] -> c<TAB>confidence``
==========  ===============================

A line is valid only if, once stripped, it matches its format exactly and any support or confidence is in the
range (0, 1]. Lists represent sets, so order and duplicates are ignored.

Each ``parse_`` function takes any DataFrame with a ``line_text`` column, and the matching ``read_`` function
applies it to files. Items are ids, or names with ``item_type="string"``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.sets import collect_canonical_set
from basketry.functions.text import (
    DECIMAL_PATTERN,
    ID_PATTERN,
    ITEM_PATTERNS,
    matches_pattern,
    build_list_pattern,
    parse_itemset,
    strip,
)
from basketry.operators.candidates import distinct_itemsets
from basketry.sources.lines import Paths, scan_lines

# A file's run id comes from the innermost directory like `run_id=17`, falling back to one like `run_000017`.
_RUN_FOLDER_PATTERNS = (r".*/run_id=(-?[0-9]+)/", r".*/run_(-?[0-9]+)/")
_RULE_SEPARATOR = "] -> "


class ParseResult(NamedTuple):
    """The records parsed from valid lines, and the rejected lines. Blank lines appear in neither."""

    rows: DataFrame
    rejects: DataFrame


def parse_basket_views(lines_df: DataFrame, item_type: str = "bigint") -> ParseResult:
    """Parse basket lines into ``basket_id, position, item``, one row per view with its zero-based position."""
    id_field, items_field = _split_on_tab()
    fields = {
        "basket_id": id_field.try_cast("bigint"),
        "items": parse_itemset(items_field, item_type),
    }
    valid_df, rejected_df = _parse_and_validate(
        lines_df, rf"{ID_PATTERN}\t{build_list_pattern(item_type)}", fields
    )
    # Lists are never empty. posexplode_outer avoids Spark's non-empty filter, which would parse each list twice more.
    return ParseResult(
        valid_df.select(
            "basket_id", F.posexplode_outer("items").alias("position", "item")
        ),
        rejected_df,
    )


def parse_baskets(lines_df: DataFrame, item_type: str = "bigint") -> ParseResult:
    """Parse basket lines into ``basket_id, items, n_lines``, merging lines with the same basket id."""
    views_df, rejected_df = parse_basket_views(lines_df, item_type)
    baskets_df = views_df.groupBy("basket_id").agg(
        collect_canonical_set("item").alias("items"),
        F.expr("count_if(position = 0) AS n_lines"),
    )
    return ParseResult(baskets_df, rejected_df)


def parse_candidates(lines_df: DataFrame, item_type: str = "bigint") -> ParseResult:
    """Parse candidate lines into ``itemset, k, n_lines``, one row per distinct itemset."""
    valid_df, rejected_df = _parse_and_validate(
        lines_df,
        build_list_pattern(item_type),
        {"itemset": parse_itemset(F.col("line"), item_type)},
    )
    return ParseResult(
        distinct_itemsets(valid_df).withColumnRenamed("n_copies", "n_lines"),
        rejected_df,
    )


def parse_itemsets(lines_df: DataFrame, item_type: str = "bigint") -> ParseResult:
    """Parse itemset lines into ``itemset, k, support, n_lines``, keeping the highest support among duplicates.

    If the input has a ``run_id`` column, itemsets are deduplicated per run.
    """
    group_cols = [name for name in lines_df.columns if name == "run_id"]
    itemset_field, support_field = _split_on_tab()
    fields = {
        "itemset": parse_itemset(itemset_field, item_type),
        "support": support_field.try_cast("double"),
    }
    valid_df, rejected_df = _parse_and_validate(
        lines_df,
        rf"{build_list_pattern(item_type)}\t{DECIMAL_PATTERN}",
        fields,
        "support > 0 AND support <= 1",
    )
    deduped_df = valid_df.groupBy(*group_cols, "itemset").agg(
        F.max("support").alias("support"), F.count("*").alias("n_lines")
    )
    return ParseResult(
        deduped_df.selectExpr(
            *group_cols, "itemset", "size(itemset) AS k", "support", "n_lines"
        ),
        rejected_df,
    )


def parse_rules(lines_df: DataFrame, item_type: str = "bigint") -> ParseResult:
    """Parse rule lines into ``antecedent, consequent, k, confidence``, keeping the highest confidence among duplicates.

    A rule whose antecedent contains its consequent is rejected.
    """
    rule_field, confidence_field = _split_on_tab()
    fields = {
        "antecedent": parse_itemset(
            F.substr(F.substring_index(rule_field, _RULE_SEPARATOR, 1), F.lit(2)),
            item_type,
            ", ",
        ),
        "consequent": F.substring_index(rule_field, _RULE_SEPARATOR, -1).try_cast(
            item_type
        ),
        "confidence": confidence_field.try_cast("double"),
    }
    pattern = rf"\[{build_list_pattern(item_type, ', ')}{_RULE_SEPARATOR}{ITEM_PATTERNS[item_type]}\t{DECIMAL_PATTERN}"
    condition = "confidence > 0 AND confidence <= 1 AND NOT array_contains(antecedent, consequent)"
    valid_df, rejected_df = _parse_and_validate(lines_df, pattern, fields, condition)
    deduped_df = valid_df.groupBy("antecedent", "consequent").agg(
        F.max("confidence").alias("confidence")
    )
    return ParseResult(
        deduped_df.selectExpr(
            "antecedent", "consequent", "size(antecedent) + 1 AS k", "confidence"
        ),
        rejected_df,
    )


def read_baskets(
    spark: SparkSession, paths: Paths, item_type: str = "bigint"
) -> ParseResult:
    """Read basket files and parse them with `parse_baskets`."""
    return parse_baskets(scan_lines(spark, paths), item_type)


def read_candidates(
    spark: SparkSession, paths: Paths, item_type: str = "bigint"
) -> ParseResult:
    """Read candidate files and parse them with `parse_candidates`."""
    return parse_candidates(scan_lines(spark, paths), item_type)


def read_itemsets(
    spark: SparkSession, paths: Paths, item_type: str = "bigint"
) -> ParseResult:
    """Read the itemset files of a single run and parse them with `parse_itemsets`."""
    return parse_itemsets(scan_lines(spark, paths), item_type)


def read_itemset_runs(
    spark: SparkSession, paths: Paths, item_type: str = "bigint"
) -> ParseResult:
    """Read and parse the itemsets of multiple runs, each under a directory like ``run_000017`` or ``run_id=17``."""
    run_id_matches = [
        F.nullif(F.regexp_extract("file_name", pattern, 1), F.lit(""))
        for pattern in _RUN_FOLDER_PATTERNS
    ]
    missing_run_error = F.raise_error(
        F.concat(F.lit("not below a run folder: "), "file_name")
    )
    run_id = F.coalesce(*run_id_matches, missing_run_error).cast("bigint")
    return parse_itemsets(
        scan_lines(spark, paths).withColumn("run_id", run_id), item_type
    )


def read_rules(
    spark: SparkSession, paths: Paths, item_type: str = "bigint"
) -> ParseResult:
    """Read rule files and parse them with `parse_rules`."""
    return parse_rules(scan_lines(spark, paths), item_type)


def read_run_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every line in a run's itemset and rule directories as ``folder, label, measure``, without validation."""
    folder = F.regexp_extract(
        "file_name", r"/(iteration_[0-9]+/(?:itemsets|probabilities))/[^/]+\z", 1
    )
    label, measure = _split_on_tab("line_text")
    lines_df = scan_lines(spark, root).select(
        folder.alias("folder"),
        label.alias("label"),
        measure.try_cast("double").alias("measure"),
    )
    return lines_df.filter("folder != ''")


def read_level_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every line in a run's level directories as ``folder, label, measure, movies``, without validation."""
    folder = F.regexp_extract(
        "file_name", r"/(join_iteration_[0-9]+|iteration_[0-9]+/[a-z]+)/[^/]+\z", 1
    )
    label, value = _split_on_tab("line_text")
    lines_df = (
        scan_lines(spark, root).withColumn("folder", folder).filter("folder != ''")
    )
    return lines_df.select(
        "folder",
        label.alias("label"),
        F.when(
            F.col("folder").rlike("/(itemsets|probabilities)"), value.try_cast("double")
        ).alias("measure"),
        F.when(F.col("folder").endswith("/users"), value).alias("movies"),
    )


def read_written_itemsets(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``itemset, k, support`` from this library's own output, which needs no validation or deduplication."""
    itemset_field, support_field = _split_on_tab("line_text")
    itemset = F.split(itemset_field, ",").cast("array<bigint>")
    return scan_lines(spark, paths).select(
        itemset.alias("itemset"),
        F.size(itemset).alias("k"),
        support_field.cast("double").alias("support"),
    )


def read_written_baskets(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``basket_id, items`` from this library's own output, which needs no merging and may have any BIGINT ids."""
    id_field, items_field = _split_on_tab("line_text")
    return scan_lines(spark, paths).select(
        id_field.cast("bigint").alias("basket_id"),
        F.split(items_field, ",").cast("array<bigint>").alias("items"),
    )


def _split_on_tab(line_col: str = "line") -> tuple[Column, Column]:
    return F.substring_index(line_col, "\t", 1), F.substring_index(line_col, "\t", -1)


def _parse_and_validate(
    lines_df: DataFrame,
    pattern: str,
    fields: dict[str, Column],
    condition: str = "true",
) -> ParseResult:
    """Parse ``fields`` from each stripped line, rejecting non-blank lines that fail ``pattern`` or ``condition``."""
    parsed_df = lines_df.withColumn("line", strip("line_text")).withColumns(fields)
    is_valid = matches_pattern(F.col("line"), pattern) & F.expr(condition)
    return ParseResult(
        parsed_df.filter(is_valid),
        parsed_df.filter(~is_valid).filter("line != ''").select(*lines_df.columns),
    )
