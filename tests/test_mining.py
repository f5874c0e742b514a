import random
from collections import Counter
from itertools import combinations, permutations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketry.operators import levels, mining, shards
from basketry.operators.baskets import movie_views
from basketry.operators.mining import frequent_itemsets, approx_frequent_itemsets
from basketry.operators.sequences import frequent_sequences
from basketry.operators.shards import ShardPlan
from basketry.operators.top_sets import top_itemsets
from basketry.operators.utility import high_utility_itemsets
from basketry.session import create_small_df
from basketry.sources.tables import read_table
from tests.support import (
    TINY_BASKETS,
    count_frequent_itemsets,
    collect_as_dict,
    get_physical_plan,
    make_random_baskets,
    rows,
    count_subsets,
    make_views_df,
)


@pytest.fixture
def many_small_shards(monkeypatch):
    """Shrink the shards so that most itemsets near the threshold are missed by some shards and need a recount."""
    monkeypatch.setattr(shards, "VIEWS_PER_SHARD", 150)
    monkeypatch.setattr(shards, "LEAST_SHARE", 0)


@pytest.mark.parametrize(
    ("min_support", "per_level"), [(0.1, [4, 6, 4, 1]), (0.6, [4, 3, 1]), (0.8, [])]
)
def test_min_support_is_exclusive(spark, min_support, per_level):
    itemsets_df = frequent_itemsets(make_views_df(spark, TINY_BASKETS), min_support)
    assert itemsets_df.columns == [
        "itemset",
        "k",
        "support_count",
        "n_baskets",
        "support",
    ]
    assert [n for _, n in sorted(rows(itemsets_df, "k").items())] == per_level


def test_support_equal_to_threshold_is_excluded_despite_float_rounding(spark):
    baskets = {basket_id: [1] if basket_id < 29 else [2] for basket_id in range(100)}
    assert collect_as_dict(frequent_itemsets(make_views_df(spark, baskets), 0.29)) == {
        (2,): 71
    }


def test_support_denominator_includes_baskets_without_frequent_items_but_not_null_rows(
    spark,
):
    baskets = {1: [1, 2, 2], 2: [1, 2, None], 3: [3] * 9, 4: [4], 5: [None], None: [3]}
    assert collect_as_dict(
        frequent_itemsets(make_views_df(spark, baskets), 0.4), value="support"
    ) == {(1,): 0.5, (2,): 0.5, (1, 2): 0.5}


@pytest.mark.parametrize("method", ["auto", "levels"])
@pytest.mark.parametrize(
    ("seed", "min_support", "max_size"), [(1, 0.06, None), (2, 0.0, 3), (3, 0.1, 1)]
)
def test_both_methods_match_brute_force(spark, method, seed, min_support, max_size):
    baskets = make_random_baskets(seed)
    itemsets_df = frequent_itemsets(
        make_views_df(spark, baskets), min_support, max_size=max_size, method=method
    )
    assert collect_as_dict(itemsets_df) == count_frequent_itemsets(
        baskets, min_support, max_size
    )


def test_itemsets_missed_by_some_shards_are_recounted(
    spark, many_small_shards, either_join
):
    baskets = make_random_baskets(4, n_baskets=300)
    with mock.patch.object(
        mining, "count_itemsets", wraps=mining.count_itemsets
    ) as recount_spy:
        assert collect_as_dict(
            frequent_itemsets(make_views_df(spark, baskets), 0.08)
        ) == count_frequent_itemsets(baskets, 0.08)
    assert recount_spy.called


def test_approx_mining_bounds_count_error_and_has_no_false_negatives(
    spark, monkeypatch
):
    # Use shards small enough that exact mining would fall back to level-wise mining.
    monkeypatch.setattr(shards, "VIEWS_PER_SHARD", 220)
    baskets = make_random_baskets(4, n_baskets=300)
    approx_counts = collect_as_dict(
        approx_frequent_itemsets(make_views_df(spark, baskets), 0.08, max_error=0.02)
    )
    exact_counts = count_subsets(baskets)
    assert set(approx_counts) >= set(count_frequent_itemsets(baskets, 0.08))
    undercounts = {exact_counts[itemset] - n for itemset, n in approx_counts.items()}
    assert min(undercounts) == 0 < max(undercounts) <= 6


def test_threshold_too_low_for_sharding_falls_back_to_levelwise_mining(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "VIEWS_PER_SHARD", 50)
    monkeypatch.setattr(levels, "MOST_PAIRED_ITEMS", 5)
    baskets = make_random_baskets(5, n_baskets=100, n_items=40, longest=5)
    assert ShardPlan(make_views_df(spark, baskets), 0.01).is_sparse
    assert collect_as_dict(
        frequent_itemsets(make_views_df(spark, baskets), 0.01)
    ) == count_frequent_itemsets(baskets, 0.01)


def test_duplicate_large_baskets_just_below_threshold_do_not_cause_candidate_explosion(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "COMFORTABLE_SHARE", 30)
    monkeypatch.setattr(mining, "SETS_PER_SHARD", 1_000)
    baskets = {
        basket_id: range(60) if basket_id < 120 else [basket_id % 60]
        for basket_id in range(1_200)
    }
    assert collect_as_dict(frequent_itemsets(make_views_df(spark, baskets))) == {
        (item,): 138 for item in range(60)
    }


@pytest.mark.parametrize("method", ["auto", "levels"])
def test_min_support_is_applied_per_group(spark, many_small_shards, method):
    baskets_by_shop = {
        "large": make_random_baskets(6, n_baskets=200),
        "small": make_random_baskets(7, n_baskets=9, longest=3),
    }
    views = [
        (shop, basket_id, item)
        for shop, baskets in baskets_by_shop.items()
        for basket_id, items in baskets.items()
        for item in items
    ]
    views_df = create_small_df(
        spark, [*views, (None, 1, 1)], "shop STRING, basket_id INT, item INT"
    )
    expected = Counter(
        (shop, *entry)
        for shop, baskets in baskets_by_shop.items()
        for entry in count_frequent_itemsets(baskets, 0.15).items()
    )
    assert (
        rows(
            frequent_itemsets(views_df, 0.15, by=["shop"], method=method),
            "shop",
            "itemset",
            "support_count",
        )
        == expected
    )


def test_string_items_sort_by_code_point(spark, many_small_shards):
    names = ["a", "B", "é", "😀", "￮", "", "a ", "10", "2"]
    baskets = {
        basket_id: [names[item] for item in items]
        for basket_id, items in make_random_baskets(8, n_baskets=200).items()
    }
    assert collect_as_dict(
        frequent_itemsets(make_views_df(spark, baskets, "STRING"), 0.08)
    ) == count_frequent_itemsets(baskets, 0.08)


def test_skewed_basket_is_pruned_before_aggregation(spark):
    baskets = {**make_random_baskets(9, n_baskets=500), -1: list(range(1_000))}
    max_basket_size = (
        ShardPlan(make_views_df(spark, baskets), 0.1)
        .baskets()
        .agg(F.max(F.size("items")))
        .first()[0]
    )
    assert max_basket_size <= 9


def test_scan_is_pruned_to_id_columns(spark, data_root):
    views_df = movie_views(read_table(spark, data_root / "sf0.001", "ratings"))
    plan = get_physical_plan(ShardPlan(views_df, 0.1).baskets())
    assert "IsNotNull(user_id)" in plan and "rated_on" not in plan


@pytest.mark.parametrize(
    "arguments",
    [
        {"min_support": -0.1},
        {"min_support": float("nan")},
        {"max_size": 0},
        {"method": "guess"},
    ],
)
def test_invalid_arguments_raise_value_error(spark, arguments):
    with pytest.raises(ValueError):
        frequent_itemsets(make_views_df(spark, TINY_BASKETS), **arguments)


def test_top_itemsets_matches_brute_force_across_shards(spark, many_small_shards):
    baskets = make_random_baskets(10, n_baskets=150)
    ranked = sorted(
        count_subsets(baskets, 3).items(), key=lambda entry: (-entry[1], entry[0])
    )
    expected = Counter(
        (k, rank, *entry)
        for k in (2, 3)
        for rank, entry in enumerate(
            [entry for entry in ranked if len(entry[0]) == k][:12], 1
        )
    )
    assert rows(top_itemsets(make_views_df(spark, baskets), (2, 3), 12)) == expected


@pytest.mark.parametrize("n_casual_users", [0, 70_000])
def test_top_itemsets_does_not_enumerate_all_ties_in_large_baskets(
    spark, n_casual_users
):
    single_item_baskets = {
        10 + user_id: [10_000 + user_id] for user_id in range(n_casual_users)
    }
    top_df = top_itemsets(
        make_views_df(
            spark,
            {1: range(3_000), 2: range(3_000), 3: [5, 7, 8, 9], **single_item_baskets},
        ),
        [4],
        3,
    )
    assert set(rows(top_df)) == {
        (4, 1, (5, 7, 8, 9), 3),
        (4, 2, (0, 1, 2, 3), 2),
        (4, 3, (0, 1, 2, 4), 2),
    }


def test_top_itemsets_finds_ties_among_rare_items_and_may_return_fewer_than_limit(
    spark,
):
    popular_item_baskets = {
        10 + user_id: [10_000 + user_id % 20] for user_id in range(200)
    }
    top_df = top_itemsets(
        make_views_df(
            spark, {1: range(1_000), 2: range(1_000), **popular_item_baskets}
        ),
        [4],
        2,
    )
    assert set(rows(top_df)) == {(4, 1, (0, 1, 2, 3), 2), (4, 2, (0, 1, 2, 4), 2)}
    top_df = top_itemsets(make_views_df(spark, {1: [1, 2], 2: [2]}), [1, 2, 3], 5)
    assert set(rows(top_df)) == {(1, 1, (2,), 2), (1, 2, (1,), 1), (2, 1, (1, 2), 1)}


def test_levelwise_mining_prunes_baskets_between_levels(spark):
    # The large baskets contain no frequent pair, so pruning by basket size alone would keep them at every level.
    rng = random.Random(0)
    baskets = {
        user_id: rng.sample(range(10, 30), 6) if user_id % 4 else [1, 2, 3, 4]
        for user_id in range(200)
    }
    with mock.patch.object(
        mining, "count_next_level", wraps=mining.count_next_level
    ) as count_spy:
        itemsets_df = frequent_itemsets(
            make_views_df(spark, baskets), 0.15, method="levels"
        )
    assert collect_as_dict(itemsets_df) == count_frequent_itemsets(baskets, 0.15)
    assert [call.args[0].count() for call in count_spy.call_args_list] == [200, 50, 50]


def test_high_utility_itemsets_matches_brute_force_despite_low_utility_subsets(spark):
    rng = random.Random(12)
    baskets = make_random_baskets(12, n_baskets=150, longest=4)
    utilities = {
        (basket_id, item): rng.randint(0, 5)
        for basket_id, items in baskets.items()
        for item in items
    }
    # Add one large itemset that exactly meets min_count and another that is one basket short.
    utilities |= {
        (200 + user_id, 20 + item): 5 for user_id in range(5) for item in range(6)
    }
    utilities |= {
        (300 + user_id, 30 + item): 5 for user_id in range(4) for item in range(9)
    }
    baskets = {
        basket_id: {item for other_id, item in utilities if other_id == basket_id}
        for basket_id, _ in utilities
    }
    expected = Counter()
    for itemset, n in count_subsets(baskets).items():
        utility = sum(
            utilities[basket_id, item]
            for basket_id in baskets
            if baskets[basket_id] >= set(itemset)
            for item in itemset
        )
        if n >= 5 and utility / sum(utilities.values()) > 0.08:
            expected[
                itemset, len(itemset), n, utility, utility / sum(utilities.values())
            ] += 1
    views_df = create_small_df(
        spark,
        [(*view, n) for view, n in utilities.items()],
        "basket_id INT, item INT, utility INT",
    )
    assert rows(high_utility_itemsets(views_df, 0.08, min_count=5)) == expected
    assert {k for itemset, k, *_ in expected if 20 in itemset} == {4, 5, 6}


def test_frequent_sequences_matches_brute_force(spark, either_join):
    rng = random.Random(11)
    views = [
        (user_id, item, item // 2 + rng.randrange(3) + item)
        for user_id in range(50)
        for item in rng.choices(range(5), k=8)
    ]
    first_view_days = {}
    for user_id, item, day in views:
        first_view_days.setdefault(user_id, {})[item] = min(
            day, first_view_days.get(user_id, {}).get(item, day)
        )
    counts = Counter(
        sequence
        for day_by_item in first_view_days.values()
        for size in range(2, 6)
        for sequence in permutations(day_by_item, size)
        if all(
            day_by_item[earlier] < day_by_item[later]
            for earlier, later in combinations(sequence, 2)
        )
    )
    expected = {sequence: n for sequence, n in counts.items() if n / 50 > 0.1}
    sequences_df = frequent_sequences(
        create_small_df(
            spark, [*views, (99, 1, None)], "basket_id INT, item INT, day INT"
        ),
        "day",
    )
    assert collect_as_dict(sequences_df, "sequence") == expected
    assert max(map(len, expected)) >= 4
