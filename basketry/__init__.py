"""Market-basket analytics on Spark: frequent itemsets, association rules, and related jobs."""

from basketry.errors import MalformedInputError, RunStopped
from basketry.operators.baskets import (
    build_baskets,
    item_support,
    movie_views,
    to_views,
)
from basketry.operators.candidates import generate_candidates
from basketry.operators.containment import match_itemsets
from basketry.operators.counting import itemset_support
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rulebook import RuleBook
from basketry.operators.rules import association_rules, measure_rules
from basketry.plans.level_tree import mine_level_tree
from basketry.plans.mining_run import MiningSettings, mine_files, mine_ratings
from basketry.plans.resumable import mine_resumably
from basketry.session import build_session
from basketry.sources.ratings import read_rating_files
from basketry.storage.scratch import scratch_scope

__all__ = [
    "MalformedInputError",
    "MiningSettings",
    "RuleBook",
    "RunStopped",
    "association_rules",
    "build_baskets",
    "build_session",
    "frequent_itemsets",
    "generate_candidates",
    "item_support",
    "itemset_support",
    "match_itemsets",
    "measure_rules",
    "mine_files",
    "mine_level_tree",
    "mine_ratings",
    "mine_resumably",
    "movie_views",
    "read_rating_files",
    "scratch_scope",
    "to_views",
]
