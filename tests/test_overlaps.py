import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from basketry.operators import graphs, pairs, partitioning, similarity
from basketry.operators.baskets import distinct_views
from basketry.operators.duplicates import near_duplicate_baskets
from basketry.operators.graphs import connected_components, bipartite_core
from basketry.operators.pairs import pair_counts
from basketry.operators.similarity import similar_items
from basketry.queries import audiences_sql
from basketry.queries.audiences import near_duplicate_baskets as near_duplicate_accounts
from basketry.session import create_small_df
from tests.support import (
    audiences,
    make_baskets_df,
    collect_as_dict,
    get_physical_plan,
    make_random_baskets,
    rows,
    run_sql,
    count_subsets,
    make_views_df,
)

SPARSE_BASKETS = {
    **make_random_baskets(1, n_baskets=120, n_items=60),
    -1: range(0, 90),
    -2: range(20, 70),
    -3: range(0, 90, 2),
}


def expected_pair_counts(baskets, min_count):
    return Counter(
        (*pair, n)
        for pair, n in count_subsets(baskets, 2).items()
        if len(pair) == 2 and n >= min_count
    )


@pytest.mark.parametrize("min_count", [1, 3])
@pytest.mark.parametrize(
    "limits",
    [{}, {"PRODUCTS_PER_TASK": 900}, {"LONG_BASKET": 10}],
    ids=["whole", "split", "set_aside"],
)
def test_pair_counts_match_brute_force(spark, monkeypatch, limits, min_count):
    for name, value in limits.items():
        monkeypatch.setattr(pairs, name, value)
    assert rows(
        pair_counts(distinct_views(make_views_df(spark, SPARSE_BASKETS)), min_count)
    ) == expected_pair_counts(SPARSE_BASKETS, min_count)


def test_pair_counts_avoid_pair_explosion_on_skewed_basket(spark):
    skewed_df = spark.range(300_000).selectExpr("0L AS basket_id", "id AS item")
    regular_df = make_views_df(spark, {1: [5, 6, 7], 2: [5, 6, -1], 3: [5, -1]})
    assert set(rows(pair_counts(skewed_df.union(regular_df), 3))) == {(5, 6, 3)}


@pytest.mark.parametrize("long_basket", [10, 1_000])
def test_similar_items_match_brute_force(spark, monkeypatch, long_basket):
    monkeypatch.setattr(pairs, "LONG_BASKET", long_basket)
    baskets_by_item = audiences(SPARSE_BASKETS)
    expected = Counter()
    for item, item_baskets in baskets_by_item.items():
        scored = sorted(
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other,
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and item_baskets & other_baskets
        )
        expected.update(
            (item, rank, other, len(item_baskets & baskets_by_item[other]), -score)
            for rank, (score, other) in enumerate(scored[:4], 1)
        )
    assert (
        rows(
            similar_items(make_views_df(spark, SPARSE_BASKETS), 4),
            "item",
            "place",
            "other",
            "n_both",
            "similarity",
        )
        == expected
    )


def test_connected_components_handle_long_path_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1_000, leaf) for leaf in range(900, 990)]
        + [(-5, -5), (-2, -1), (-1, -2)]
    )
    expected_components = [range(151), [*range(900, 990), 1_000], [-5], [-2, -1]]
    components_df = connected_components(
        create_small_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert rows(components_df, "node", "component", "component_size") == Counter(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )


@pytest.mark.parametrize("most_filtered", [2, 5_000])
def test_bipartite_core_matches_iterative_pruning(spark, monkeypatch, most_filtered):
    monkeypatch.setattr(graphs, "MOST_FILTERED_ITEMS", most_filtered)
    chain = {100 + link: [0, 50 + link, 51 + link] for link in range(7)}
    baskets = {**make_random_baskets(2, n_baskets=30, n_items=20), **chain}
    core, previous_core = {
        basket: set(items) for basket, items in baskets.items()
    }, None
    while core != previous_core:
        previous_core, baskets_by_item = core, audiences(core)
        core = {
            basket: {item for item in items if len(baskets_by_item[item]) >= 2}
            for basket, items in core.items()
            if len(items) >= 3
        }
    assert core and not set(chain) & set(core)
    core_df = bipartite_core(make_views_df(spark, baskets), 3, 2)
    assert collect_as_dict(core_df, "basket_id", "items") == {
        basket: tuple(sorted(items)) for basket, items in core.items()
    }


def test_near_duplicates_match_brute_force_including_exact_duplicates(
    spark, either_join
):
    rng = random.Random(3)
    originals = [rng.sample(range(300), 40) for _ in range(8)]
    variants = [
        items[: 40 - n_dropped] for items in originals for n_dropped in (0, 3, 8, 15)
    ]
    baskets = dict(enumerate([*variants, *[originals[0]] * 12, [], []]))
    expected = Counter(
        (a, b, len({*x} & {*y}) / len({*x, *y}))
        for (a, x), (b, y) in combinations(baskets.items(), 2)
        if x and len({*x} & {*y}) / len({*x, *y}) >= 0.8
    )
    assert (
        rows(
            near_duplicate_baskets(
                make_baskets_df(spark, baskets), 0.8, miss_chance=1e-9
            )
        )
        == expected
    )


def test_near_duplicate_accounts_have_high_recall_and_no_false_positives(
    spark, data_root
):
    true_pairs = set(
        run_sql(data_root / "sf0.01", audiences_sql.SIMILAR_LONG_BASKETS)[1]
    )
    actual_pairs = set(rows(near_duplicate_accounts(spark, data_root / "sf0.01")))
    assert (
        actual_pairs <= true_pairs and len(actual_pairs) >= 0.95 * len(true_pairs) > 0
    )


def test_pair_counts_avoid_self_join_and_do_not_truncate_long_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "PRODUCTS_PER_TASK", 100_000)
    baskets = {1: range(600), 2: range(0, 600, 5), 3: range(250, 520)}
    counts_df = pair_counts(make_views_df(spark, baskets), 2)
    assert "SortMergeJoin" not in get_physical_plan(counts_df)
    assert rows(counts_df) == expected_pair_counts(baskets, 2)


def test_item_families_partitions_scale_with_basket_count(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PRODUCTS_PER_TASK", 900)
    partition_counts = []

    def pair_counts_spy(*args):
        partition_counts.append(
            (counts_df := pair_counts(*args)).rdd.getNumPartitions()
        )
        return counts_df

    monkeypatch.setattr(similarity, "pair_counts", pair_counts_spy)
    views_df = make_views_df(
        spark, {basket: [basket % 50, basket % 50 + 50] for basket in range(400)}
    )
    families_df = similarity.item_families(views_df, 3, Fraction(3, 10))
    assert rows(families_df) == {(item, item % 50, 2): 1 for item in range(100)}
    assert partition_counts == [8]


def test_similar_items_are_unchanged_with_many_small_partitions(spark, monkeypatch):
    expected = rows(similar_items(make_views_df(spark, SPARSE_BASKETS), 3))
    monkeypatch.setattr(pairs, "PRODUCTS_PER_TASK", 500)
    actual_df = similar_items(make_views_df(spark, SPARSE_BASKETS), 3)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\([^)]*, (\d+)\)", get_physical_plan(actual_df)
                ),
            )
        )
        > 15
    )
    assert rows(actual_df) == expected


@pytest.mark.parametrize("n_baskets", [100, 300])
def test_view_deduplication_partitions_scale_with_row_count(
    spark, monkeypatch, n_baskets
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    views_df = make_views_df(
        spark, {basket: [basket % 7, 9, 9] for basket in range(n_baskets)}
    )
    deduplicated_df = similarity.Audiences(views_df).views
    assert len(deduplicated_df.inputFiles()) == 3 * n_baskets / 100
    assert rows(deduplicated_df) == dict.fromkeys(rows(views_df), 1)


@pytest.mark.parametrize("n_baskets", [150, 450])
def test_basket_length_partitions_scale_with_basket_count(
    spark, monkeypatch, n_baskets
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(pairs, "LONG_BASKET", 10)
    counter = pairs.PairCounter(
        make_views_df(
            spark, {**dict.fromkeys(range(n_baskets), (1, 2)), -1: range(100)}
        )
    )
    assert counter._lengths.rdd.getNumPartitions() == 2 * n_baskets / 100 + 1
    assert counter.longest_baskets(2) == {-1: 100}
