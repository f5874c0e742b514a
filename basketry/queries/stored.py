"""Queries that load, validate and reuse the output files of previous mining runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import counting
from basketry.operators.baskets import build_baskets_for_itemsets
from basketry.operators.candidates import generate_candidates
from basketry.operators.containment import match_itemsets
from basketry.operators.lattice import audit_itemsets, compare_runs
from basketry.operators.partitioning import repartition_across_tasks
from basketry.plans.ingest import quarantine_rejected_lines
from basketry.plans.stages import write_rules_from_itemsets
from basketry.queries.common import (
    BASKET_COLUMNS,
    ITEMSET_COLUMNS,
    select_flattened,
    load_candidates,
    load_log_views,
    resolve_output_root,
    materialize_text_files,
)
from basketry.sources.results import (
    parse_basket_views,
    parse_baskets,
    parse_itemsets,
    read_baskets,
    read_candidates,
    read_itemset_runs,
    read_rules,
)
from basketry.sources.tables import read_table
from basketry.storage.scratch import checkpoint, stash


def read_basket_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the basket files into one basket per user, quarantining malformed lines."""
    parsed = read_baskets(
        spark, materialize_text_files(spark, data_dir, "basket_lines")
    )
    return select_flattened(
        quarantine_rejected_lines(parsed, resolve_output_root(spark, output_root)),
        *BASKET_COLUMNS,
        "n_lines",
    )


def read_itemset_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the itemset files of all runs into one table of itemsets and supports, quarantining malformed lines."""
    parsed = read_itemset_runs(
        spark, materialize_text_files(spark, data_dir, "itemset_lines")
    )
    return select_flattened(
        quarantine_rejected_lines(parsed, resolve_output_root(spark, output_root)),
        "run_id",
        "itemset",
        "k",
        "support",
        "n_lines",
    )


def read_candidate_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the candidate files as deduplicated canonical itemsets, quarantining malformed lines."""
    parsed = read_candidates(
        spark, materialize_text_files(spark, data_dir, "candidate_lines")
    )
    return select_flattened(
        quarantine_rejected_lines(parsed, resolve_output_root(spark, output_root)),
        "itemset",
        "k",
        "n_lines",
    )


def read_rule_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the published rule files as deduplicated rules, quarantining malformed lines."""
    parsed = read_rules(spark, materialize_text_files(spark, data_dir, "rule_lines"))
    return select_flattened(
        quarantine_rejected_lines(parsed, resolve_output_root(spark, output_root)),
        "antecedent",
        "consequent",
        "k",
        "confidence",
    )


def audit_stored_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downward-closure violations in each stored run: missing subsets, or support exceeding that of a subset."""
    violations = audit_itemsets(_load_stored_itemsets(spark, data_dir), ["run_id"])
    return select_flattened(violations, *violations.columns)


def prune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's candidates whose subsets are all stored. Unstored candidates form the negative border."""
    itemsets = _load_stored_itemsets(spark, data_dir)
    candidates = generate_candidates(itemsets, prune=True, by=["run_id"])
    with_support = candidates.join(itemsets, ["run_id", "itemset", "k"], "left")
    return select_flattened(
        with_support, "run_id", "itemset", "k", "support IS NOT NULL AS is_stored"
    )


def rules_from_stored_itemsets(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Derive and write each stored run's association rules using only its itemset files."""
    itemsets = parse_itemsets(read_table(spark, data_dir, "itemset_lines")).rows
    rules = write_rules_from_itemsets(itemsets, resolve_output_root(spark, output_root))
    return select_flattened(
        rules, "run_id", "antecedent", "consequent", "k", "support", "confidence"
    )


def compare_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored run against the previous run, labeling itemsets ``new``, ``gone`` or ``kept``."""
    changes = compare_runs(_load_stored_itemsets(spark, data_dir))
    return select_flattened(changes, *changes.columns)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each stored basket and each candidate itemset it contains."""
    views = parse_basket_views(read_table(spark, data_dir, "basket_lines")).rows
    candidates = checkpoint(load_candidates(spark, data_dir))
    matches = match_itemsets(
        repartition_across_tasks(
            build_baskets_for_itemsets(views, candidates), "basket_id"
        ),
        candidates,
    )
    return select_flattened(matches, "basket_id AS user_id", "itemset", "k")


def reduce_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate size, return the full stored baskets that contain a candidate, so later levels scan less data."""
    retained_baskets = counting.reduce_baskets(
        _load_stored_baskets(spark, data_dir), load_candidates(spark, data_dir)
    )
    return select_flattened(retained_baskets, "k", *BASKET_COLUMNS)


def candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact support in the ratings log for each candidate itemset that occurs in at least one basket."""
    supports = counting.itemset_support(
        load_log_views(spark, data_dir), load_candidates(spark, data_dir)
    )
    return select_flattened(supports, *ITEMSET_COLUMNS)


def _load_stored_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stash(parse_itemsets(read_table(spark, data_dir, "itemset_lines")).rows)


def _load_stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baskets(read_table(spark, data_dir, "basket_lines")).rows.select(
        "basket_id", "items"
    )
