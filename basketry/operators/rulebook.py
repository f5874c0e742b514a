"""Apply association rules to baskets: recommendations, forward chaining, evaluation and backtesting."""

from __future__ import annotations

from functools import cached_property, reduce
from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, share
from basketry.functions.sets import with_item
from basketry.kernels.firings import UNKNOWN_TIME, RulePage
from basketry.kernels.sets import ItemsetPage
from basketry.operators.baskets import (
    build_baskets_for_itemsets,
    build_baskets,
    count_baskets,
    distinct_views,
    members,
)
from basketry.operators.containment import SetIndex
from basketry.operators.counting import (
    ItemsetCounter,
    broadcast_itemsets,
    map_with_broadcast_itemsets,
)
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.mining import frequent_itemsets
from basketry.operators.partitioning import repartition_across_tasks
from basketry.operators.ranking import top_per_group
from basketry.operators.rules import rules_from_counts
from basketry.operators.sequences import build_timelines
from basketry.storage.scratch import checkpoint, stash_with_aggregates


class RuleBook:
    """A set of distinct ``antecedent, consequent, confidence`` rules, prepared once and applied to many baskets."""

    def __init__(self, rules: DataFrame):
        self._rules = SizedTable.of(
            rules.select("antecedent", "consequent", "confidence")
        )

    def relevant(self, views: DataFrame) -> DataFrame:
        """Filter views to items that appear in a rule; other items cannot affect which rules fire."""
        return lookup_join(views, self.items, "item", "left_semi")

    def match(self, baskets: DataFrame) -> DataFrame:
        """Join each basket to every rule whose antecedent it contains, keeping the columns of both."""
        return lookup_join(self._antecedents.match(baskets), self._rules, "antecedent")

    def fire(self, baskets: DataFrame) -> DataFrame:
        """Return the rows of `match` whose basket does not already contain the consequent."""
        return self.match(repartition_across_tasks(baskets, "basket_id")).filter(
            "NOT array_contains(items, consequent)"
        )

    def recommend(self, views: DataFrame, limit: int) -> DataFrame:
        """Return ``basket_id, place, item, score, n_rules`` for each basket's top ``limit`` new items.

        ``score`` is the highest confidence among the ``n_rules`` rules that fire for the item. Ties break by item.
        """
        if limit < 1:
            raise ValueError(f"limit must be at least 1, not {limit}")
        baskets = build_baskets(self.relevant(views))
        if broadcast_rules := self._shipped:
            return repartition_across_tasks(baskets, "basket_id").mapInArrow(
                lambda batches: RulePage(broadcast_rules.value).recommend(
                    batches, limit
                ),
                self._offer_schema(
                    views, "confidence AS score", "0L AS n_rules", "1 AS place"
                ),
            )
        firings = self.fire(baskets).withColumnRenamed("consequent", "item")
        recommendations = firings.groupBy("basket_id", "item").agg(
            F.max("confidence").alias("score"), F.count("*").alias("n_rules")
        )
        return top_per_group(
            recommendations, ["basket_id"], [F.desc("score"), "item"], limit
        )

    def first_firings(self, first_views: DataFrame, since: int) -> DataFrame:
        """Return ``basket_id, item, confidence, fired_at, is_repeat`` for each item's first firing after ``since``.

        ``first_views`` has one ``basket_id, item, time`` row per view, with ``time`` as a long. A rule fires when its
        antecedent is complete, unless the basket already contains the consequent. ``confidence`` is the maximum over
        the rules firing at that time, and ``is_repeat`` indicates whether any rule also fired at or before ``since``.
        """
        if broadcast_rules := self._shipped:
            baskets = repartition_across_tasks(first_views, "basket_id").groupBy(
                "basket_id"
            )
            times = F.collect_list(F.coalesce("time", F.lit(UNKNOWN_TIME)))
            baskets = baskets.agg(
                F.collect_list("item").alias("items"), times.alias("times")
            )
            return baskets.mapInArrow(
                lambda batches: RulePage(broadcast_rules.value).first_firings(
                    batches, since
                ),
                self._offer_schema(
                    first_views, "confidence", "0L AS fired_at", "false AS is_repeat"
                ),
            )
        completed_at = F.expr("array_max(transform(antecedent, item -> times[item]))")
        matches = self.match(build_timelines(first_views)).withColumn(
            "at", completed_at
        )
        firings = matches.filter("coalesce(times[consequent] > at, true)")
        earliest = firings.groupBy("basket_id", F.col("consequent").alias("item")).agg(
            F.expr(
                f"min(struct(at AS fired_at, -confidence AS doubt)) FILTER (WHERE at > {since}) AS first"
            ),
            F.expr(f"min(at) <= {since} AS is_repeat"),
        )
        columns = (
            "basket_id",
            "item",
            "-first.doubt AS confidence",
            "first.fired_at",
            "is_repeat",
        )
        return earliest.filter("first IS NOT NULL").selectExpr(*columns)

    def chain(self, views: DataFrame) -> DataFrame:
        """Return ``basket_id, item, step`` by forward chaining: each step adds the consequents of all firing rules.

        Baskets are independent, so all steps run in a single pass if the rules are small enough to broadcast.
        """
        baskets = build_baskets(self.relevant(views))
        broadcast_rules = broadcast_itemsets(
            SizedTable(self._as_sets(), self._rules.n_bytes)
        )
        if broadcast_rules is None:
            return self._chain_by_joins(baskets)
        schema = views.selectExpr("basket_id", "item", "1 AS step").schema
        return map_with_broadcast_itemsets(
            repartition_across_tasks(baskets, "basket_id"),
            broadcast_rules,
            ItemsetPage.chain_forward,
            schema,
        )

    def _chain_by_joins(self, active_baskets: DataFrame) -> DataFrame:
        """Forward-chain with one join per step, processing only baskets that gained items in the previous step."""
        additions = []
        for step in count(1):
            firings = self.fire(active_baskets).groupBy("basket_id")
            updated = firings.agg(
                F.first("items").alias("items"),
                F.collect_set("consequent").alias("added"),
            )
            updated, n_updated = stash_with_aggregates(updated, F.count("*"))
            additions.append(
                updated.selectExpr(
                    "basket_id", "explode(added) AS item", f"{step} AS step"
                )
            )
            if not n_updated:
                return reduce(DataFrame.union, additions)
            active_baskets = updated.selectExpr(
                "basket_id", "concat(items, added) AS items"
            )

    def _as_sets(self, *extra_columns: str) -> DataFrame:
        """Return each rule as ``itemset, k``, with the consequent as the last item."""
        itemset = "array_append(antecedent, consequent) AS itemset"
        return self._rules.rows.selectExpr(
            itemset, "size(itemset) AS k", *extra_columns
        )

    def _offer_schema(self, views: DataFrame, *columns: str) -> StructType:
        recommendations = self._rules.rows.selectExpr("consequent AS item", *columns)
        return StructType(
            [views.schema["basket_id"], *recommendations.schema]
        ).toNullable()

    @cached_property
    def _shipped(self) -> Broadcast[pa.Table] | None:
        """The broadcast rule table for `RulePage`, or None if there are no rules or too many to broadcast."""
        return (
            broadcast_itemsets(
                SizedTable(self._as_sets("confidence"), self._rules.n_bytes)
            )
            if self._rules.n_bytes
            else None
        )

    @cached_property
    def items(self) -> SizedTable:
        """The items that appear in any rule, as an ``item`` column."""
        return SizedTable.of(members(self._as_sets()))

    @cached_property
    def _antecedents(self) -> SetIndex:
        return SetIndex(self._rules.rows.select("antecedent"), "antecedent")


def evaluate_rules(
    rules: DataFrame, views: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Evaluate every rule against another set of views, including rules whose antecedent matches no basket.

    Returns ``antecedent, consequent, published, n_antecedent, n_both, confidence, is_frequent``.
    """
    rules = checkpoint(
        rules.withColumn("itemset", with_item("antecedent", "consequent"))
    )
    counter = ItemsetCounter(
        rules.selectExpr("explode(array(antecedent, itemset)) AS itemset").distinct()
    )
    counts = SizedTable.of(
        counter.count(build_baskets_for_itemsets(views, counter.sets))
    )
    antecedent_counts = counts.select(
        "itemset AS antecedent", "support_count AS n_antecedent"
    )
    rule_counts = lookup_join(rules, antecedent_counts, "antecedent", "left")
    rule_counts = lookup_join(
        rule_counts,
        counts.select("itemset", "support_count AS n_both"),
        "itemset",
        "left",
    )
    return rule_counts.fillna(0, ["n_antecedent", "n_both"]).select(
        "antecedent",
        "consequent",
        F.col("confidence").alias("published"),
        "n_antecedent",
        "n_both",
        share("n_both", "n_antecedent").alias("confidence"),
        (share("n_both", max(1, count_baskets(views))) > min_support).alias(
            "is_frequent"
        ),
    )


def backtest_rules(
    train_views: DataFrame,
    test_views: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Mine rules on ``train_views`` and measure how often their predictions occur in the later ``test_views``.

    ``n_open`` training baskets contain the antecedent but not the consequent, and ``n_followed`` of those gain it
    in the test period. Returns both counts with ``antecedent, consequent, confidence, follow_rate``.
    """
    mined_rules = rules_from_counts(frequent_itemsets(train_views, min_support))
    keys = ["antecedent", "consequent"]
    rules = checkpoint(
        mined_rules.selectExpr(
            *keys, "confidence", "antecedent_count - support_count AS n_open"
        )
    )
    consequents = SizedTable.of(rules.selectExpr("consequent AS item").distinct())
    test_items = distinct_views(
        lookup_join(test_views, consequents, "item", "left_semi")
    ).withColumnRenamed("item", "consequent")
    baskets = build_baskets(lookup_join(train_views, consequents, "item", "left_semi"))
    new_items = test_items.join(baskets, "basket_id").filter(
        "NOT array_contains(items, consequent)"
    )
    hit_counts = (
        SetIndex(rules.select(*keys), "antecedent", ["consequent"])
        .match(new_items)
        .groupBy(*keys)
        .count()
    )
    results = rules.join(hit_counts, keys, "left").selectExpr(
        *rules.columns, "coalesce(count, 0) AS n_followed"
    )
    return results.withColumn("follow_rate", share("n_followed", "n_open"))
