"""Level-wise mining stages as standalone jobs that exchange data through text files.

`basketry.plans.mining_run` produces the same itemsets and rules much faster. These jobs are for workflows that
inspect or edit the candidates or baskets between levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.baskets import (
    build_baskets,
    filter_frequent,
    frequent_items,
    filter_views_by_items,
    with_support,
)
from basketry.operators.candidates import generate_candidates, leave_one_out
from basketry.operators.counting import ItemsetCounter, count_itemsets
from basketry.operators.rules import association_rules
from basketry.sinks.results import (
    basket_lines,
    itemset_lines,
    rule_lines,
    write_candidates,
    write_results,
    write_rules,
)
from basketry.storage.scratch import checkpoint, stash


def write_first_level(
    views: DataFrame, output_root: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Write the frequent 1-itemsets and the baskets filtered to those items; return the filtered baskets."""
    items = frequent_items(views, min_support)
    baskets = stash(build_baskets(filter_views_by_items(views, items)))
    singletons = items.selectExpr("array(item) AS itemset", "1 AS k", "support")
    write_results(
        output_root,
        itemset_lines(singletons),
        basket_lines(baskets.withColumn("k", F.lit(1))),
    )
    return baskets


def write_next_candidates(
    itemsets: DataFrame, output_root: str, *, prune: bool = False
) -> DataFrame:
    """Write and return the candidates generated from each level of ``itemsets``, separately for each run."""
    candidates = stash(
        generate_candidates(stash(itemsets), prune=prune, by=_run_key_columns(itemsets))
    )
    write_candidates(candidates, output_root)
    return candidates


def write_counted_candidates(
    baskets: DataFrame,
    candidates: DataFrame,
    output_root: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_baskets: int | None = None,
) -> DataFrame:
    """Count candidates of any size; write the frequent ones, their rules and each level's baskets.

    Candidate subsets are counted in the same pass, so the rules don't depend on earlier levels. Each level
    keeps the baskets that contain at least one of its candidates, with all their items. Pass the original
    ``n_baskets`` if ``baskets`` has already been filtered this way. Returns the rules.
    """
    baskets = stash(baskets)
    counter = ItemsetCounter(candidates)
    subsets = leave_one_out(counter.sets.filter("k > 1")).selectExpr(
        "subset AS itemset"
    )
    counts = count_itemsets(
        baskets, counter.sets.select("itemset").union(subsets).distinct()
    )
    supports = with_support(counts, baskets.count() if n_baskets is None else n_baskets)
    frequent = checkpoint(filter_frequent(supports, min_support))
    itemsets = frequent.join(counter.sets, "itemset", "left_semi")
    rules = checkpoint(
        association_rules(frequent).join(counter.sets, "itemset", "left_semi")
    )
    write_results(
        output_root,
        itemset_lines(itemsets),
        rule_lines(rules),
        basket_lines(counter.holders(baskets)),
    )
    return rules


def write_rules_from_itemsets(itemsets: DataFrame, output_root: str) -> DataFrame:
    """Write and return the rules for each run's stored frequent itemsets, without reading any baskets."""
    rules = stash(association_rules(stash(itemsets), by=_run_key_columns(itemsets)))
    write_rules(rules, output_root)
    return rules


def _run_key_columns(itemsets: DataFrame) -> list[str]:
    return ["run_id"] if "run_id" in itemsets.columns else []
