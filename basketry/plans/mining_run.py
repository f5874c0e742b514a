"""End-to-end pipeline that mines rating exports and writes frequent itemsets and rules as text, by level."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.measures import (
    DEFAULT_MIN_SUPPORT,
    check_max_size,
    check_min_support,
)
from basketry.operators.baskets import (
    filter_by_max_basket_id,
    filter_by_max_item_id,
    movie_views,
)
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules
from basketry.plans.ingest import set_aside
from basketry.sinks.results import itemset_lines, rule_lines, write_results
from basketry.sources.lines import Paths
from basketry.sources.ratings import Layout, read_rating_files
from basketry.storage.folders import Folder


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for a mining run.

    Attributes:
        min_support: Fraction of users that an itemset's support must exceed.
        max_size: Maximum number of movies in an itemset.
        max_movie_id: Inclusive upper bound on movie IDs.
        max_user_id: Exclusive upper bound on user IDs. Both bounds are intended for scalability benchmarks,
            and both are applied before users are counted.
    """

    min_support: float = DEFAULT_MIN_SUPPORT
    max_size: int | None = None
    max_movie_id: int | None = None
    max_user_id: int | None = None

    def __post_init__(self) -> None:
        check_min_support(self.min_support)
        check_max_size(self.max_size)


class MiningResult(NamedTuple):
    """The itemsets and rules written by a run."""

    itemsets: DataFrame
    rules: DataFrame


def mine_files(
    spark: SparkSession,
    paths: Paths,
    output_root: str,
    settings: MiningSettings = MiningSettings(),
    *,
    layout: Layout = "blocks",
    strict: bool = False,
) -> MiningResult:
    """Mine all exports at ``paths`` as one dataset, including unrated views, into an empty ``output_root``.

    Invalid lines are written to the ``_rejected`` table under the root. In strict mode they fail the run.
    """
    Folder(spark, output_root).require_empty()
    id_bounds = {"heading >": settings.max_movie_id, "user_id >=": settings.max_user_id}
    out_of_range = " OR ".join(
        f"{comparison} {bound:d}"
        for comparison, bound in id_bounds.items()
        if bound is not None
    )
    parsed = read_rating_files(
        spark,
        paths,
        layout,
        strict=strict,
        ids_only=True,
        unwanted=out_of_range or "false",
    )
    return mine_ratings(parsed.ratings, output_root, settings, rejects=parsed.faults)


def mine_ratings(
    ratings: DataFrame,
    output_root: str,
    settings: MiningSettings = MiningSettings(),
    rejects: DataFrame | None = None,
) -> MiningResult:
    """Mine ``user_id, movie_id`` rows into ``iteration_k/itemsets`` and ``iteration_k/probabilities``.

    No output, including upstream ``rejects``, is written until mining succeeds. The ``_SUCCESS`` marker
    is written last.
    """
    root = Folder(ratings.sparkSession, output_root)
    root.require_empty()
    views = filter_by_max_basket_id(
        filter_by_max_item_id(movie_views(ratings), settings.max_movie_id),
        settings.max_user_id,
    )
    itemsets = frequent_itemsets(
        views, settings.min_support, max_size=settings.max_size
    )
    rules = association_rules(itemsets)
    write_results(output_root, itemset_lines(itemsets), rule_lines(rules))
    if rejects is not None:
        set_aside(rejects, output_root)
    root.touch("_SUCCESS")
    return MiningResult(itemsets, rules)
