from collections import Counter
from itertools import combinations

import pytest

from basketry.operators import counting, joins
from basketry.operators.baskets import (
    build_baskets,
    filter_by_max_basket_id,
    filter_by_max_item_id,
    union_views,
)
from basketry.operators.candidates import distinct_itemsets, generate_candidates
from basketry.operators.containment import match_itemsets
from basketry.operators.counting import (
    ItemsetCounter,
    ItemsetPages,
    itemset_support,
    reduce_baskets,
)
from tests.support import (
    TINY_BASKETS,
    make_baskets_df,
    count_frequent_itemsets,
    collect_as_dict,
    make_random_baskets,
    rows,
    make_itemsets_df,
    get_shuffle_bytes,
    count_subsets,
    make_views_df,
)

BASKETS = make_random_baskets(1, n_baskets=150)
CANDIDATES = [
    (0,),
    (8,),
    (0, 1),
    (2, 7),
    (0, 1, 2),
    (5, 6, 7, 8),
    (0, 1, 2, 3),
    (0, 404),
]
EXPECTED_MATCHES = [
    (basket_id, itemset)
    for basket_id, items in BASKETS.items()
    for itemset in CANDIDATES
    if set(itemset) <= set(items)
]


def test_max_item_id_is_inclusive_and_max_basket_id_is_exclusive(spark):
    filtered_df = filter_by_max_basket_id(
        filter_by_max_item_id(make_views_df(spark, TINY_BASKETS), 2), 3
    )
    assert set(rows(filtered_df)) == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_union_views_keeps_duplicates_and_fills_missing_columns(spark):
    views_df = make_views_df(spark, {1: [2]})
    assert rows(
        union_views(views_df, views_df, views_df.selectExpr("*", "5 AS rating"))
    ) == {(1, 2, None): 2, (1, 2, 5): 1}


def test_distinct_itemsets_ignores_item_order_and_duplicates(spark):
    assert set(
        rows(distinct_itemsets(make_itemsets_df(spark, [[10, 2], [2, 10, 2], [2]])))
    ) == {((2, 10), 2, 2), ((2,), 1, 1)}


@pytest.mark.parametrize("prune", [False, True])
def test_generate_candidates_matches_pairwise_unions(spark, either_join, prune):
    frequent = set(count_frequent_itemsets(BASKETS, 0.07))
    unions = {
        tuple(sorted({*a, *b}))
        for a, b in combinations(frequent, 2)
        if len(a) == len(b) == len({*a, *b}) - 1
    }
    pruned_unions = {
        union
        for union in unions
        if frequent.issuperset(combinations(union, len(union) - 1))
    }
    assert pruned_unions < unions
    candidates_df = generate_candidates(make_itemsets_df(spark, frequent), prune=prune)
    assert rows(candidates_df) == Counter(
        (union, len(union)) for union in (pruned_unions if prune else unions)
    )


def test_match_itemsets_equals_nested_loop_join(spark, either_join):
    assert rows(
        match_itemsets(
            make_baskets_df(spark, BASKETS), make_itemsets_df(spark, CANDIDATES)
        )
    ) == Counter(EXPECTED_MATCHES)


def test_support_divides_by_total_baskets_and_omits_unmatched_itemsets(
    spark, either_join
):
    expected = {
        itemset: n / len(BASKETS)
        for itemset, n in Counter(itemset for _, itemset in EXPECTED_MATCHES).items()
    }
    assert (
        collect_as_dict(
            itemset_support(
                make_views_df(spark, BASKETS), make_itemsets_df(spark, CANDIDATES)
            ),
            value="support",
        )
        == expected
    )


def test_reduce_baskets_keeps_all_items_of_matching_baskets(spark, either_join):
    expected = {
        (basket_id, tuple(sorted(set(BASKETS[basket_id]))), len(itemset))
        for basket_id, itemset in EXPECTED_MATCHES
    }
    baskets_df = build_baskets(make_views_df(spark, BASKETS))
    assert rows(
        reduce_baskets(baskets_df, make_itemsets_df(spark, CANDIDATES))
    ) == Counter(expected)


def test_counts_are_summed_across_batches_per_group(spark, either_join, spark_setting):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    baskets_df = make_baskets_df(spark, {**BASKETS, 999: []}).selectExpr(
        "*", "basket_id % 2 AS parity"
    )
    counts_df = ItemsetCounter(make_itemsets_df(spark, CANDIDATES)).count(
        baskets_df, per="parity"
    )
    expected = Counter(
        (basket_id % 2, itemset) for basket_id, itemset in EXPECTED_MATCHES
    )
    assert rows(counts_df, "parity", "itemset", "support_count") == Counter(
        (*key, n) for key, n in expected.items()
    )


def test_counting_falls_back_to_join_above_bitmap_item_limit(spark, monkeypatch):
    monkeypatch.setattr(counting, "MOST_BITMAP_ITEMS", 2)
    expected = count_subsets(BASKETS, 2)
    assert (
        collect_as_dict(
            ItemsetCounter(make_itemsets_df(spark, expected)).count(
                make_baskets_df(spark, BASKETS)
            )
        )
        == expected
    )
    reduced_df = reduce_baskets(
        make_baskets_df(spark, BASKETS), make_itemsets_df(spark, CANDIDATES)
    )
    assert rows(reduced_df, "basket_id", "k") == Counter(
        {(basket_id, len(itemset)) for basket_id, itemset in EXPECTED_MATCHES}
    )


def test_route_sends_only_relevant_baskets_and_items_to_each_page(spark):
    pages = ItemsetPages(
        make_itemsets_df(spark, [(5, 7), (1, 2), (5, 6), (1, 3)]), n_pages=2
    )
    assert collect_as_dict(pages.sets, value="page") == {
        (1, 2): 0,
        (1, 3): 0,
        (5, 6): 1,
        (5, 7): 1,
    }
    routed_df = pages.route(
        make_baskets_df(
            spark, {10: range(100), 11: [1, 3, 6, 7], 12: [2, 3, 6], 13: []}
        )
    )
    actual = sorted(
        (basket_id, page, sorted(items))
        for basket_id, items, page in routed_df.collect()
    )
    assert actual == [(10, 0, [1, 2, 3]), (10, 1, [5, 6, 7]), (11, 0, [1, 3])]


def test_counter_without_itemsets_returns_no_rows(spark, either_join):
    counter = ItemsetCounter(make_itemsets_df(spark, []))
    assert not rows(counter.count(make_baskets_df(spark, TINY_BASKETS))) and not rows(
        counter.holders(make_baskets_df(spark, TINY_BASKETS))
    )


def test_containment_join_shuffle_size_is_linear_in_basket_size(
    spark, monkeypatch, spark_setting
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.adaptive.enabled", "false")

    def measure_shuffle_bytes(basket_size):
        pairs_df = make_itemsets_df(spark, [(item, item + 1) for item in range(49)])
        matches_df = match_itemsets(
            make_baskets_df(spark, {1: range(basket_size)}), pairs_df
        )
        assert len(matches_df.collect()) == 49
        return get_shuffle_bytes(matches_df._jdf.queryExecution().executedPlan())

    assert 0 < measure_shuffle_bytes(10_000) < 2.2 * measure_shuffle_bytes(5_000)
