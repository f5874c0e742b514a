"""Level-wise mining that commits each level, so an interrupted run can resume from the last commit."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.errors import RunStopped
from basketry.functions.measures import (
    DEFAULT_MIN_SUPPORT,
    check_max_size,
    check_min_support,
)
from basketry.operators.baskets import (
    build_baskets,
    count_baskets,
    filter_frequent,
    item_support,
    filter_views_by_items,
    members,
    with_support,
)
from basketry.operators.levels import baskets_for_next_level, count_next_level
from basketry.session import create_small_df
from basketry.storage.commits import Commit, CommitLog

_RUN_SCHEMA = "n_baskets BIGINT, min_support DOUBLE"


def mine_resumably(
    views: DataFrame,
    output_root: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    *,
    max_size: int | None = None,
    should_stop: Callable[[int], bool] = lambda level: False,
) -> DataFrame:
    """Start or resume a run under ``output_root`` and return all frequent itemsets stored there.

    Level ``k`` is stored as commit ``k``. The first commit also stores the basket count, the support
    threshold, and the baskets filtered to frequent items, so a restart never reads ``views``. Completed
    levels are skipped, and restarting a finished run is a no-op.

    ``should_stop`` is called before each level is committed. If it returns True, for example because
    a maintenance window is closing, `RunStopped` is raised.
    """
    check_min_support(min_support)
    check_max_size(max_size)
    commit_log = CommitLog(views.sparkSession, output_root)
    id_type, item_type = (
        views.schema[name].dataType.simpleString() for name in ("basket_id", "item")
    )
    level_schema = f"itemset ARRAY<{item_type}>, k INT, support_count BIGINT, n_baskets BIGINT, support DOUBLE"

    def raise_if_stop_requested(level: int) -> None:
        if should_stop(level):
            raise RunStopped(f"stopped during level {level}")

    if not commit_log.holds(1):
        with commit_log.commit(1) as commit:
            _write_first_level(commit, views, min_support)
            raise_if_stop_requested(1)
    n_baskets, stored_support = commit_log.read("run", _RUN_SCHEMA, [1]).first()
    if stored_support != min_support:
        raise ValueError(
            f"{output_root} holds a run at support {stored_support}, not {min_support}"
        )

    baskets = commit_log.read(
        "baskets", f"basket_id {id_type}, items ARRAY<{item_type}>", [1]
    )
    k = commit_log.latest()
    n_sets = commit_log.read("itemsets", level_schema, [k]).count()
    while n_sets > k and k < (max_size or math.inf):
        prev_itemsets = commit_log.read("itemsets", level_schema, [k])
        k = k + 1
        baskets = baskets_for_next_level(baskets, prev_itemsets, k - 1)
        counts = count_next_level(
            baskets, prev_itemsets, k, n_sets, math.floor(min_support * n_baskets)
        )
        with commit_log.commit(k) as commit:
            itemsets = filter_frequent(with_support(counts, n_baskets), min_support)
            n_sets = commit.write("itemsets", itemsets).count()
            raise_if_stop_requested(k)
    return commit_log.read("itemsets", level_schema)


def _write_first_level(commit: Commit, views: DataFrame, min_support: float) -> None:
    n_baskets = count_baskets(views)
    commit.write(
        "run",
        create_small_df(views.sparkSession, [(n_baskets, min_support)], _RUN_SCHEMA),
    )
    items = filter_frequent(item_support(views, n_baskets), min_support)
    singletons = items.selectExpr(
        "array(item) AS itemset", "1 AS k", "support_count", "n_baskets", "support"
    )
    singletons = commit.write("itemsets", singletons)
    commit.write(
        "baskets",
        build_baskets(filter_views_by_items(views, members(singletons))).filter(
            F.size("items") > 1
        ),
    )
