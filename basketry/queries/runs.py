"""End-to-end mining runs and the individual stages of a level-wise run."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from basketry.errors import RunStopped
from basketry.operators.baskets import movie_views
from basketry.operators.exports import export_totals
from basketry.operators.reports import level_report
from basketry.plans import level_tree
from basketry.plans.mining_run import MiningSettings, mine_files
from basketry.plans.resumable import mine_resumably
from basketry.plans.stages import (
    write_counted_candidates,
    write_first_level,
    write_next_candidates,
)
from basketry.queries.common import (
    BASKET_COLUMNS,
    ITEMSET_COLUMNS,
    select_flattened,
    load_log_views,
    resolve_output_root,
    materialize_text_files,
)
from basketry.sources.ratings import explode_blocks, read_rating_files
from basketry.sources.results import (
    parse_basket_views,
    parse_itemsets,
    read_baskets,
    read_candidates,
    read_level_tree,
    read_run_lines,
)
from basketry.sources.tables import read_table
from basketry.storage.scratch import stash


def mine_rating_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Mine the block files and write the frequent itemsets and association rules for each level.

    Returns one row per frequent itemset and item. A 1-itemset has no rule, so its confidence is null.
    """
    result = mine_files(
        spark,
        [materialize_text_files(spark, data_dir, "rating_blocks")],
        resolve_output_root(spark, output_root),
    )
    singletons = select_flattened(
        result.itemsets.filter("k = 1"),
        "itemset",
        "itemset[0]",
        "k",
        "support",
        "double(NULL)",
    )
    return select_flattened(
        result.rules, "itemset", "consequent", "k", "support", "confidence"
    ).union(singletons)


def mine_raw_exports(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    min_support: float = 0.15,
) -> DataFrame:
    """Mine the rated and unrated raw exports together, without reformatting, and return the output lines."""
    root = resolve_output_root(spark, output_root)
    mine_files(
        spark,
        [materialize_text_files(spark, data_dir, "raw_lines")],
        root,
        MiningSettings(min_support),
        layout="raw",
    )
    return read_run_lines(spark, root)


def mine_capped_blocks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    min_support: float = 0.1,
    max_movie_id: int = 10_000,
    max_user_id: int = 40_000,
) -> DataFrame:
    """Mine the block files with upper bounds on movie ids (inclusive) and user ids (exclusive), for scalability tests."""
    settings = MiningSettings(
        min_support, max_movie_id=max_movie_id, max_user_id=max_user_id
    )
    input_path = materialize_text_files(spark, data_dir, "rating_blocks")
    result = mine_files(
        spark, [input_path], resolve_output_root(spark, output_root), settings
    )
    return select_flattened(
        result.itemsets,
        "itemset",
        "k",
        "support_count",
        "n_baskets AS n_users",
        "support",
    )


def mine_level_tree(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Mine the raw exports, write each level's candidates, baskets, itemsets and rules, and return the output lines.

    Rerunning with the same output root skips completed levels and computes the rest.
    """
    root = resolve_output_root(spark, output_root)
    level_tree.mine_level_tree(
        spark, [materialize_text_files(spark, data_dir, "raw_lines")], root
    )
    return read_level_tree(spark, root)


def count_block_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact user, movie, view and block counts for the block files. The user count is the support denominator."""
    parsed = read_rating_files(
        spark,
        materialize_text_files(spark, data_dir, "rating_blocks"),
        "blocks",
        ids_only=True,
    )
    return export_totals(parsed.kept)


def build_first_level(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the frequent 1-itemsets and regroup the per-movie blocks into per-user baskets of frequent movies."""
    views = stash(
        movie_views(explode_blocks(read_table(spark, data_dir, "rating_blocks")))
    )
    return select_flattened(
        write_first_level(views, resolve_output_root(spark, output_root)),
        *BASKET_COLUMNS,
    )


def join_level_candidates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Generate and write the candidate (k+1)-itemsets for each level k of each stored run."""
    itemsets = parse_itemsets(read_table(spark, data_dir, "itemset_lines")).rows
    return select_flattened(
        write_next_candidates(itemsets, resolve_output_root(spark, output_root)),
        "run_id",
        "itemset",
        "k",
    )


def count_level_candidates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count support for the stored candidates in the basket files; write frequent itemsets, rules and retained baskets."""
    baskets = read_baskets(
        spark, materialize_text_files(spark, data_dir, "basket_lines")
    ).rows.select("basket_id", "items")
    candidates = read_candidates(
        spark, materialize_text_files(spark, data_dir, "candidate_lines")
    ).rows
    rules = write_counted_candidates(
        baskets, candidates, resolve_output_root(spark, output_root)
    )
    return select_flattened(
        rules, "itemset", "consequent", "k", "support_count", "support", "confidence"
    )


def resume_mining(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stop_level: int = 3,
) -> DataFrame:
    """Simulate failure recovery: interrupt mining of the basket files at ``stop_level``, then resume from saved state."""
    views = stash(
        parse_basket_views(read_table(spark, data_dir, "basket_lines")).rows.select(
            "basket_id", "item"
        )
    )
    root = resolve_output_root(spark, output_root)
    with suppress(RunStopped):
        mine_resumably(views, root, should_stop=lambda level: level == stop_level)
    return select_flattened(mine_resumably(views, root), *ITEMSET_COLUMNS)


def mining_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the ratings log and count the candidates, matches, retained baskets, frequent itemsets and rules per level."""
    return level_report(load_log_views(spark, data_dir))
