"""Writers for the text formats exchanged between mining runs.

Level ``k`` of a run has this directory layout under the output root::

    iteration_k/itemsets        a,b,c<TAB>support
    iteration_k/probabilities   [a, b] -> c<TAB>confidence
    iteration_k/users           user<TAB>a,b,c
    join_iteration_k            a,b,c

Rows with a ``run_id`` go to partition subdirectories such as ``run_id=17``. Each ``*_lines`` function returns
``folder, line`` rows, so `write_results` can union several result types and write them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketry.functions.sets import format_rule, format_itemset
from basketry.functions.text import NAME_PATTERN, matches_pattern
from basketry.sinks.files import write_folders


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Format ``itemset, k, support`` rows as output lines."""
    return _lines(
        itemsets,
        "iteration_%d/itemsets",
        F.col("itemset"),
        format_itemset("itemset"),
        "support",
    )


def rule_lines(rules: DataFrame) -> DataFrame:
    """Format ``antecedent, consequent, k, confidence`` rows as output lines."""
    items = F.array_append("antecedent", F.col("consequent"))
    label = format_rule("antecedent", F.col("consequent"))
    return _lines(rules, "iteration_%d/probabilities", items, label, "confidence")


def basket_lines(baskets: DataFrame) -> DataFrame:
    """Format ``basket_id, items`` rows as output lines, under their level if ``k`` is present, otherwise in ``users``."""
    folder_format = "iteration_%d/users" if "k" in baskets.columns else "users"
    return _lines(
        baskets, folder_format, F.col("items"), "basket_id", format_itemset("items")
    )


def candidate_lines(candidates: DataFrame) -> DataFrame:
    """Format ``itemset, k`` rows as output lines."""
    return _lines(
        candidates, "join_iteration_%d", F.col("itemset"), format_itemset("itemset")
    )


def write_itemsets(itemsets: DataFrame, root: str) -> None:
    """Write the itemsets of all levels in the `itemset_lines` format."""
    write_folders(itemset_lines(itemsets), root)


def write_rules(rules: DataFrame, root: str) -> None:
    """Write the rules of all levels in the `rule_lines` format."""
    write_folders(rule_lines(rules), root)


def write_baskets(baskets: DataFrame, root: str) -> None:
    """Write baskets in the `basket_lines` format."""
    write_folders(basket_lines(baskets), root)


def write_candidates(candidates: DataFrame, root: str) -> None:
    """Write the candidates of all levels in the `candidate_lines` format."""
    write_folders(candidate_lines(candidates), root)


def write_results(root: str, *line_dfs: DataFrame) -> None:
    """Union several ``folder, line`` DataFrames and write them under ``root``."""
    write_folders(reduce(DataFrame.unionByName, line_dfs), root)


def _lines(
    df: DataFrame, folder_format: str, items: Column, *fields: Column | str
) -> DataFrame:
    folder = (
        F.format_string(folder_format, "k")
        if "%d" in folder_format
        else F.lit(folder_format)
    )
    partition_columns = ["run_id"] if "run_id" in df.columns else []
    line = F.concat_ws("\t", *fields)
    if isinstance(df.select(items).schema[0].dataType.elementType, StringType):
        separator_error = F.raise_error(
            F.concat(F.lit("an item holds a separator of the text format: "), line)
        )
        line = F.when(
            F.forall(items, lambda item: matches_pattern(item, NAME_PATTERN)), line
        ).otherwise(separator_error)
    return df.select(*partition_columns, folder.alias("folder"), line.alias("line"))
