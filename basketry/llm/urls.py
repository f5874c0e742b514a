"""URL classification by an allow/block list, falling back to association rules learned from labelled URLs.

A URL's *tokens* are its runs of letters, prefixed with their component: ``host:shop``, ``path:en``, ``query:ref``.
Itemsets that predict a verdict are mined level by level from all tokens of each URL. Rules are indexed by their
rarest token, so each URL is compared with only a few candidate rules. No Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.rows import bounded_sample, lower_ascii, store, store_with_size
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.partitioning import get_task_slots
from basketry.session import first_value, create_small_df

ALLOW, BLOCK = "allow", "block"
VERDICT_LIST_SCHEMA = "host STRING, path STRING, verdict STRING"

_RULE_SCHEMA = "anchor STRING, antecedent ARRAY<STRING>, verdict STRING, support DOUBLE, confidence DOUBLE"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def apply_verdict_list(pages: DataFrame, verdict_list: DataFrame) -> DataFrame:
    """Match each page against ``host, path, verdict`` rules and return ``page_id, url, host, path, rule, verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest rule wins; ties go to a blocking rule, then to the name
    that sorts last. ``rule`` and ``verdict`` are null if no rule matches. Rules containing a null are ignored.
    """
    rule_name = F.concat("site", "path")
    rule_entry = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    verdict_list = verdict_list.select(
        lower_ascii(F.col("host")).alias("site"), "path", "verdict"
    ).dropna()
    rules_by_site = SizedTable.of(
        verdict_list.groupBy("site").agg(F.collect_set(rule_entry).alias("entries"))
    )
    max_labels = first_value(
        rules_by_site.rows, F.max(F.size(F.split("site", r"\."))), default=1
    )

    classified = pages.select(
        "page_id",
        "url",
        lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    classified = classified.withColumn("best", F.lit(None))
    best_match = F.array_max(
        F.filter("entries", lambda rule: F.startswith("path", rule["path"]))
    )
    for n_labels in range(1, max_labels + 1):
        classified = lookup_join(
            classified.withColumn("site", F.substring_index("host", ".", -n_labels)),
            rules_by_site,
            "site",
            "left",
        )
        classified = classified.withColumn("best", F.greatest("best", best_match)).drop(
            "site", "entries"
        )
    return classified.select(
        "page_id", "url", "host", "path", "best.rule", "best.verdict"
    )


@dataclass(frozen=True)
class UrlRules:
    """Association rules ``anchor, antecedent, verdict, support, confidence``.

    The anchor is the antecedent's rarest token.
    """

    rules: SizedTable

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        min_support: float = 0.002,
        min_count: int = 3,
        min_confidence: float = 0.9,
        max_size: int | None = None,
        sample_size: int = 200_000,
    ) -> UrlRules:
        """Mine rules from the distinct ``url, verdict`` rows with a non-null URL and an allow or block verdict.

        Finds every rule that meets the support and confidence thresholds, unless a subset of its tokens gives the
        same verdict with equal or higher confidence. The rule set is empty if there are no valid training rows.

        Args:
            labelled: The training rows.
            min_support: Minimum fraction of the sample that must have a rule's tokens and verdict.
            min_count: Minimum support as an absolute count, which guards against spurious rules in small samples.
            min_confidence: Minimum fraction of the URLs with a rule's tokens that must have its verdict.
            max_size: Maximum number of tokens per rule. Unlimited by default.
            sample_size: Maximum number of training rows, sampled deterministically by hash.
        """
        size_limits = [sample_size] if max_size is None else [sample_size, max_size]
        if (
            not (0 < min_support <= 1 and 0 <= min_confidence <= 1)
            or min(size_limits) < 1
        ):
            raise ValueError(
                "min_support and min_confidence must be shares, and the sizes at least 1"
            )
        spark = labelled.sparkSession
        valid_rows = labelled.select("url", "verdict").filter(
            F.isnotnull("url") & F.col("verdict").isin(ALLOW, BLOCK)
        )
        sample = bounded_sample(valid_rows, sample_size, ["url", "verdict"])
        sample = store(
            sample.select(
                F.xxhash64("url", "verdict").alias("example"), url_tokens(), "verdict"
            )
        )
        n_urls = sample.count()
        min_support_count = max(min_count, math.ceil(min_support * n_urls), 1)
        if min_support_count > n_urls:
            return cls(SizedTable.stored(create_small_df(spark, [], _RULE_SCHEMA)))

        items = _merge_equivalent_tokens(sample, min_support_count)
        levels = _mine_candidate_itemsets(
            _baskets(sample, items), min_support_count, max_size
        )
        rules = reduce(DataFrame.unionByName, levels).withColumn(
            "support", F.col("count") / n_urls
        )
        rules = rules.filter(F.col("confidence") >= min_confidence).filter(
            "confidence > best_part"
        )
        return cls(store_with_size(_expand_rules(rules, items, len(levels))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlRules:
        """Load rules written by `save`, or any Parquet table with the same schema."""
        return cls(SizedTable.stored(spark.read.schema(_RULE_SCHEMA).parquet(path)))

    def save(self, path: str) -> None:
        """Write the rules to a new Parquet table, where they can be reviewed and pruned before use."""
        self.rules.rows.write.parquet(path)

    def judge(self, pages: DataFrame, verdict_list: DataFrame) -> DataFrame:
        """Classify each page, adding ``learned_rule, learned_verdict, confidence`` to the `apply_verdict_list` columns.

        If no rule in ``verdict_list`` matches, the verdict falls back to the best learned rule, and then to allow.
        Learned rules are ranked by confidence, then support; ties go to a blocking rule.
        """
        pages = apply_verdict_list(pages, verdict_list).withColumn(
            "tokens", url_tokens()
        )
        pages = pages.withColumn("token_set", F.xxhash64("tokens"))
        matches = _match_rules(
            pages.select("token_set", "tokens").distinct(), self.rules
        )
        best_rule = F.max(F.struct("confidence", "support", "verdict", "antecedent"))
        predictions = matches.groupBy("token_set").agg(
            F.array_join(best_rule["antecedent"], " ").alias("learned_rule"),
            best_rule["verdict"].alias("learned_verdict"),
            best_rule["confidence"].alias("confidence"),
        )
        classified = lookup_join(
            pages.drop("tokens"), store_with_size(predictions), "token_set", "left"
        ).drop("token_set")
        return classified.withColumn(
            "verdict", F.coalesce("verdict", "learned_verdict", F.lit(ALLOW))
        )


def url_tokens() -> Column:
    """Tokenize the ``url`` column into a sorted array of distinct ``tokens``."""

    def tokenize_part(part_name: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            lower_ascii(_extract_url_part(group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    tokens = F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return F.sort_array(F.array_distinct(tokens)).alias("tokens")


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _merge_equivalent_tokens(sample: DataFrame, min_support_count: int) -> SizedTable:
    """Return frequent tokens as ``item, tokens, count``, merging those in exactly the same URLs into one item."""
    occurrences = sample.select("example", F.explode("tokens").alias("token"))
    posting_lists = occurrences.groupBy("token").agg(
        F.sort_array(F.collect_list("example")).alias("examples")
    )
    items = (
        posting_lists.filter(F.size("examples") >= min_support_count)
        .groupBy("examples")
        .agg(F.collect_list("token").alias("tokens"))
    )
    return store_with_size(
        items.selectExpr(
            "monotonically_increasing_id() AS item", "tokens", "size(examples) AS count"
        )
    )


def _baskets(sample: DataFrame, items: SizedTable) -> DataFrame:
    """Return ``rest, bad, good`` per URL: its items, rarest first, and its one-hot encoded verdict (block, allow)."""
    item_lookup = items.select("tokens[0] AS token", "item", "count")
    occurrences = lookup_join(
        sample.select("example", "verdict", F.explode("tokens").alias("token")),
        item_lookup,
        "token",
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))[
        "item"
    ].alias("rest")
    baskets = occurrences.groupBy("example", "verdict").agg(sorted_items)
    return baskets.selectExpr(
        "rest",
        f"bigint(verdict = '{BLOCK}') AS bad",
        f"bigint(verdict = '{ALLOW}') AS good",
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_support_count: int, max_size: int | None
) -> list[DataFrame]:
    """Return candidate itemsets as ``items, verdict, count, against, confidence, best_part``, one DataFrame per size.

    ``against`` counts counterexamples (URLs with the opposite verdict), and ``best_part`` is the highest confidence
    of any proper subset. As in FP-growth, an itemset is extended within its conditional pattern base: the ``rest``
    of the baskets that have it as ``prefix``. Every item must exclude at least one counterexample. Otherwise the
    itemset and all its supersets are at least as confident without that item, so pruning them loses no rules.
    """
    bases = baskets.withColumn("prefix", F.array().cast("array<bigint>"))
    levels = []
    frontier = None
    verdict_counts = F.sum("bad").alias("bad"), F.sum("good").alias("good")
    unpivot_sql = f"stack(2, '{BLOCK}', bad, good, '{ALLOW}', good, bad) AS (verdict, count, against)"
    while True:
        bases = store(bases.groupBy("prefix", "rest").agg(*verdict_counts))
        itemsets = (
            bases.withColumn("item", F.explode("rest"))
            .groupBy("prefix", "item")
            .agg(*verdict_counts)
        )
        itemsets = itemsets.selectExpr(
            "array_append(prefix, item) AS items", unpivot_sql
        ).filter(F.col("count") >= min_support_count)
        itemsets = itemsets.withColumn(
            "confidence", F.expr("count / (count + against)")
        )
        levels.append(
            store(
                _prune_by_subsets(itemsets, frontier)
                if frontier
                else itemsets.withColumn("best_part", F.lit(0.0))
            )
        )
        frontier = SizedTable.stored(levels[-1].filter("against > 0"))
        if not frontier.n_bytes or len(levels) == max_size:
            return levels
        bases = _extend_conditional_bases(bases, frontier)


def _prune_by_subsets(itemsets: DataFrame, previous_level: SizedTable) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in ``previous_level`` with more counterexamples; add ``best_part``."""
    subsets = itemsets.selectExpr(
        "*", "explode(transform(items, item -> array_remove(items, item))) AS part"
    )
    subset_stats = previous_level.select(
        "items AS part",
        "verdict",
        "against AS before",
        "greatest(confidence, best_part) AS best",
    )
    subsets = lookup_join(subsets, subset_stats, ["part", "verdict"]).filter(
        "against < before"
    )
    itemsets = subsets.groupBy(*itemsets.columns).agg(
        F.count("*").alias("n_parts"), F.max("best").alias("best_part")
    )
    return itemsets.filter("n_parts = size(items)").drop("n_parts")


def _extend_conditional_bases(bases: DataFrame, frontier: SizedTable) -> DataFrame:
    """Derive the conditional pattern bases of the ``frontier`` itemsets from those of their prefixes."""
    extensions = frontier.rows.selectExpr(
        "slice(items, 1, size(items) - 1) AS prefix", "element_at(items, -1) AS item"
    )
    extensions = SizedTable(
        extensions.groupBy("prefix").agg(F.collect_set("item").alias("ends")),
        frontier.n_bytes,
    )
    bases = (
        lookup_join(bases, extensions, "prefix")
        .withColumn("rest", F.array_intersect("rest", "ends"))
        .drop("ends")
    )
    bases = bases.selectExpr("*", "posexplode(rest) AS (place, item)").filter(
        "place + 1 < size(rest)"
    )
    extended_columns = (
        "array_append(prefix, item) AS prefix",
        "slice(rest, place + 2, size(rest)) AS rest",
    )
    return bases.selectExpr(*extended_columns, "bad", "good")


def _expand_rules(rules: DataFrame, items: SizedTable, max_items: int) -> DataFrame:
    """Expand each rule into every combination of one token per item, since new URLs may have only some of them."""
    rule_columns = "verdict", "support", "confidence"
    rule_items = lookup_join(
        rules.select("items", *rule_columns, F.explode("items").alias("item")),
        items,
        "item",
    )
    token_choices = F.expr(
        "collect_list(transform(tokens, token -> named_struct('count', count, 'token', token)))"
    )
    rules = rule_items.groupBy("items", *rule_columns).agg(
        token_choices.alias("choices")
    )
    choice_columns = [f"choice{i}" for i in range(max_items)]
    for i, column in enumerate(choice_columns):
        rules = rules.withColumn(column, F.explode_outer(F.get("choices", i)))
    combination = F.array_compact(F.array(*choice_columns))
    anchor = F.array_min(combination)["token"]
    antecedent = F.sort_array(combination["token"])
    return rules.select(
        anchor.alias("anchor"), antecedent.alias("antecedent"), *rule_columns
    )


def _match_rules(token_sets: DataFrame, rule_index: SizedTable) -> DataFrame:
    """Join each row, via an inverted index, to the rules whose ``antecedent`` is a subset of its ``tokens``."""
    candidates = lookup_join(
        token_sets.withColumn("anchor", F.explode("tokens")), rule_index, "anchor"
    )
    return candidates.filter(
        F.forall("antecedent", lambda token: F.array_contains("tokens", token))
    )
