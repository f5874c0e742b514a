"""Generate, score and prune association rules from frequent itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.measures import exact_product, share
from basketry.operators.candidates import leave_one_out
from basketry.operators.containment import SetIndex
from basketry.operators.joins import lookup_join
from basketry.operators.ranking import top_per_group
from basketry.storage.scratch import checkpoint


def association_rules(
    itemsets: DataFrame, min_confidence: float | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Generate one rule per item of each itemset with ``k > 1``, using that item as the consequent.

    ``confidence`` is the itemset's support divided by the antecedent's. Rules whose antecedent is missing from
    ``itemsets`` are dropped. The output keeps the itemset columns and adds ``antecedent_support`` and, if the
    input has counts, ``antecedent_count``.
    """
    count_columns = (
        ["support_count AS antecedent_count"]
        if "support_count" in itemsets.columns
        else []
    )
    antecedents = itemsets.selectExpr(
        *by, "itemset AS antecedent", "support AS antecedent_support", *count_columns
    )
    candidates = leave_one_out(itemsets.filter("k > 1"))
    candidates = candidates.withColumnsRenamed(
        {"subset": "antecedent", "left_out": "consequent"}
    )
    confidence = share("support", "antecedent_support")
    rules = candidates.join(antecedents, [*by, "antecedent"]).withColumn(
        "confidence", confidence
    )
    return (
        rules
        if min_confidence is None
        else rules.filter(F.col("confidence") >= min_confidence)
    )


def rules_from_counts(itemsets: DataFrame) -> DataFrame:
    """Return `association_rules` with confidence computed from counts, so that equal fractions tie exactly."""
    return association_rules(itemsets).withColumn(
        "confidence", share("support_count", "antecedent_count")
    )


def measure_rules(itemsets: DataFrame) -> DataFrame:
    """Generate rules with lift, leverage and conviction, which adjust for the consequent's popularity.

    ``lift`` is the ratio of the support to that expected under independence, and ``leverage`` the
    difference. ``conviction`` is the ratio of expected to observed failures, null for a rule that never fails.
    """
    return _join_consequent_stats(association_rules(itemsets), itemsets).selectExpr(
        "*",
        "confidence / consequent_support AS lift",
        "support - antecedent_support * consequent_support AS leverage",
        "if(support_count < antecedent_count, try_divide(1 - consequent_support, 1 - confidence), NULL) AS conviction",
    )


def best_rules_per_antecedent(rules: DataFrame, limit: int) -> DataFrame:
    """Return each antecedent's top rules by confidence, ranked in ``place``. Ties break by ascending consequent."""
    return top_per_group(
        rules, ["antecedent"], [F.desc("confidence"), "consequent"], limit
    )


def non_redundant_rules(itemsets: DataFrame) -> DataFrame:
    """Return ``antecedent, consequent, confidence, best_simpler`` for rules more confident than every simpler rule.

    A simpler rule has the same consequent and a proper, possibly empty, subset of the antecedent.
    The full set of subsets is never enumerated. There is always a best simpler rule that improves on its direct
    parents, so rules that don't are pruned first and the rest are compared using a containment join.
    """
    rules = _join_consequent_stats(association_rules(itemsets), itemsets).selectExpr(
        "antecedent",
        "consequent",
        "support_count AS hits",
        "antecedent_count AS tries",
        "consequent_count",
        "n_baskets",
    )
    rules = checkpoint(
        rules.filter(_has_higher_confidence("consequent_count", "n_baskets"))
    )
    simpler_columns = (
        "antecedent AS simpler",
        "consequent",
        "hits AS simpler_hits",
        "tries AS simpler_tries",
    )
    improves_on_simpler = _has_higher_confidence("simpler_hits", "simpler_tries")

    parents = leave_one_out(
        rules.withColumn("itemset", F.col("antecedent"))
    ).withColumnRenamed("subset", "simpler")
    redundant = parents.join(
        rules.selectExpr(*simpler_columns), ["simpler", "consequent"]
    ).filter(~improves_on_simpler)
    keys = ["antecedent", "consequent"]
    candidates = checkpoint(rules.join(redundant.select(*keys), keys, "left_anti"))

    # Each candidate also matches itself, which retains rules whose only simpler rule has an empty antecedent.
    matches = SetIndex(
        candidates.selectExpr(*simpler_columns), "simpler", ["consequent"]
    ).match(candidates, "antecedent")
    is_proper_subset = F.size("simpler") < F.size("antecedent")
    comparisons = matches.groupBy(*candidates.columns).agg(
        F.bool_and(~is_proper_subset | improves_on_simpler).alias("beats_all"),
        F.max(F.when(is_proper_subset, share("simpler_hits", "simpler_tries"))).alias(
            "best_nonempty"
        ),
    )
    return comparisons.filter("beats_all").selectExpr(
        *keys,
        "hits / tries AS confidence",
        "greatest(best_nonempty, consequent_count / n_baskets) AS best_simpler",
    )


def _has_higher_confidence(numerator: str, denominator: str) -> Column:
    """Test ``hits / tries > numerator / denominator`` exactly; doubles cannot distinguish very close fractions."""
    return exact_product(F.col("hits"), F.col(denominator)) > exact_product(
        F.col(numerator), F.col("tries")
    )


def _join_consequent_stats(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    consequent_stats = itemsets.filter("k = 1").selectExpr(
        "itemset[0] AS consequent",
        "support AS consequent_support",
        "support_count AS consequent_count",
    )
    return lookup_join(rules, consequent_stats, "consequent")
