from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rulebook import RuleBook
from basketry.operators.rules import association_rules, non_redundant_rules
from basketry.queries.rules import sitting_rules
from basketry.session import create_small_df
from basketry.sources.tables import ITEMSET_SCHEMA, RATING_LOG_SCHEMA
from tests.support import (
    count_frequent_itemsets,
    get_physical_plan,
    make_random_baskets,
    rows,
    make_views_df,
)

RULE_SCHEMA = "antecedent ARRAY<BIGINT>, consequent BIGINT, confidence DOUBLE"


def test_non_redundant_rules_match_brute_force(spark, either_join):
    baskets = make_random_baskets(2, n_baskets=80, n_items=7, longest=12)
    counts = {(): len(baskets), **count_frequent_itemsets(baskets, 0.04)}

    def confidence(antecedent, consequent):
        return Fraction(
            counts[tuple(sorted((*antecedent, consequent)))], counts[antecedent]
        )

    expected = Counter()
    for itemset in (itemset for itemset in counts if len(itemset) > 1):
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            max_subset_confidence = max(
                confidence(subset, consequent)
                for size in range(len(antecedent))
                for subset in combinations(antecedent, size)
            )
            if confidence(antecedent, consequent) > max_subset_confidence:
                expected[
                    antecedent,
                    consequent,
                    float(confidence(antecedent, consequent)),
                    float(max_subset_confidence),
                ] += 1
    assert (
        rows(
            non_redundant_rules(frequent_itemsets(make_views_df(spark, baskets), 0.04))
        )
        == expected
    )


def test_confidence_comparison_is_exact_beyond_double_precision(spark):
    n = 10**10
    counts = [([1], n), ([2], n), ([1, 2], n - 1)]
    assert (n - 1) / n == n / (n + 1)
    redundant_df = create_small_df(
        spark,
        [(itemset, len(itemset), c, n + 1, c / (n + 1)) for itemset, c in counts],
        ITEMSET_SCHEMA,
    )
    assert non_redundant_rules(redundant_df).count() == 0
    counts = [([1], n + 1), ([2], 4 * n - 1), ([1, 2], n)]
    assert n / (n + 1) == (4 * n - 1) / (4 * n + 3)
    non_redundant_df = create_small_df(
        spark,
        [
            (itemset, len(itemset), c, 4 * n + 3, c / (4 * n + 3))
            for itemset, c in counts
        ],
        ITEMSET_SCHEMA,
    )
    assert non_redundant_rules(non_redundant_df).count() == 2


def test_recommendations_use_highest_confidence_and_exclude_viewed_items(
    spark, either_join
):
    rules_df = create_small_df(
        spark,
        [
            ([1], 2, 0.9),
            ([1], 5, 0.4),
            ([1, 2], 5, 0.7),
            ([2], 4, 0.7),
            ([2], 6, 0.1),
            ([3], 7, 1.0),
        ],
        RULE_SCHEMA,
    )
    recommendations_df = RuleBook(rules_df).recommend(
        make_views_df(spark, {10: [1, 2, 2], 11: [8]}), 2
    )
    assert set(
        rows(recommendations_df, "basket_id", "place", "item", "score", "n_rules")
    ) == {(10, 1, 4, 0.7, 1), (10, 2, 5, 0.7, 2)}


def test_forward_chaining_terminates_on_cyclic_rules(spark, either_join):
    rules_df = create_small_df(
        spark,
        [
            ([1], 2, 1.0),
            ([2], 1, 1.0),
            ([2], 3, 1.0),
            ([1, 3], 4, 1.0),
            ([4, 9], 5, 1.0),
        ],
        RULE_SCHEMA,
    )
    inferred_df = RuleBook(rules_df).chain(
        make_views_df(spark, {10: [1], 11: [2], 12: [3]})
    )
    assert rows(inferred_df) == Counter(
        [(10, 2, 1), (10, 3, 2), (10, 4, 3), (11, 1, 1), (11, 3, 1), (11, 4, 2)]
    )


def test_sitting_rules_count_sessions_not_users(spark, tmp_path):
    # Three sessions: user 1 views movies 5 and 6, then only movie 5 after a 31-minute gap; user 2 views movie 7.
    events = [(5, 1, 0), (6, 1, 30), (5, 1, 61), (7, 2, 0), (7, 2, 1)]
    events = [
        (movie, user, None, None, datetime(2024, 1, 1) + timedelta(minutes=minute))
        for movie, user, minute in events
    ]
    create_small_df(spark, events, RATING_LOG_SCHEMA).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    assert set(rows(sitting_rules(spark, str(tmp_path)))) == {
        ("5", 6, 1 / 3, 0.5, 1.5),
        ("6", 5, 1 / 3, 1.0, 1.5),
    }


def test_first_firings_report_only_earliest_match_per_item(spark, either_join):
    rules_df = create_small_df(
        spark,
        [([1], 9, 0.8), ([1, 2], 9, 0.9), ([3], 9, 1.0), ([2], 3, 0.85)],
        RULE_SCHEMA,
    )
    view_times = {
        10: {1: 5, 2: 5, 3: 7},
        11: {1: 0, 3: 4},
        12: {1: 6, 9: 6},
        13: {1: 0},
        14: {1: None, 2: 3, 3: None},
    }
    views = [
        (basket, *view)
        for basket, time_by_item in view_times.items()
        for view in time_by_item.items()
    ]
    firings_df = RuleBook(rules_df).first_firings(
        create_small_df(spark, views, "basket_id BIGINT, item BIGINT, time BIGINT"), 0
    )
    assert rows(
        firings_df, "basket_id", "item", "confidence", "fired_at", "is_repeat"
    ) == {
        (10, 9, 0.9, 5, False): 1,
        (10, 3, 0.85, 5, False): 1,
        (11, 9, 1.0, 4, True): 1,
        (14, 9, 0.9, 3, False): 1,
        (14, 3, 0.85, 3, False): 1,
    }


def test_recommendations_match_brute_force_without_window_sort(spark):
    baskets = make_random_baskets(4, n_baskets=150)
    antecedents = [
        list(items) for size in (1, 2) for items in combinations(range(9), size)
    ]
    rules = [
        (items, item, (sum(items) + item) % 4 / 4)
        for items in antecedents
        for item in range(9)
    ]
    expected = Counter()
    for basket, basket_items in baskets.items():
        confidences_by_item = {
            item: [
                c
                for items, consequent, c in rules
                if consequent == item and {*items} <= {*basket_items}
            ]
            for item in range(9)
        }
        top_items = sorted(
            (-max(confidences), item, len(confidences))
            for item, confidences in confidences_by_item.items()
            if item not in basket_items
        )[:3]
        expected.update(
            (basket, rank, item, -score, n)
            for rank, (score, item, n) in enumerate(top_items, 1)
        )
    recommendations_df = RuleBook(create_small_df(spark, rules, RULE_SCHEMA)).recommend(
        make_views_df(spark, baskets), 3
    )
    assert "Window" not in get_physical_plan(recommendations_df)
    assert (
        rows(recommendations_df, "basket_id", "place", "item", "score", "n_rules")
        == expected
    )
