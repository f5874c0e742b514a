import random
from collections import Counter

import pytest

from basketry.operators import significance
from basketry.operators.counting import ItemsetCounter
from basketry.operators.significance import randomize_baskets, significant_itemsets
from basketry.operators.summaries import covering_items, summary_itemsets
from tests.support import (
    audiences,
    make_baskets_df,
    collect_as_dict,
    make_random_baskets,
    rows,
    make_itemsets_df,
    make_views_df,
)


def test_covering_items_stops_when_all_baskets_are_covered(spark):
    cover_df = covering_items(
        make_views_df(spark, {1: [1, 2], 2: [1, 2], 3: [1, 2], 4: [4, 3]}), 20
    )
    assert set(rows(cover_df)) == {(1, 1, 3, 3, 0.75), (2, 3, 1, 4, 1.0)}


def test_covering_items_matches_sequential_greedy_algorithm(spark):
    uncovered = baskets = make_random_baskets(1, n_baskets=400, n_items=120, longest=3)
    expected = {}
    for _ in range(25):
        item, basket_ids = min(
            audiences(uncovered).items(), key=lambda pair: (-len(pair[1]), pair[0])
        )
        expected[item] = len(basket_ids)
        uncovered = {
            basket_id: items
            for basket_id, items in uncovered.items()
            if basket_id not in basket_ids
        }
    cover_df = covering_items(make_views_df(spark, baskets), 25).orderBy("place")
    assert [(row.item, row.n_new) for row in cover_df.collect()] == list(
        expected.items()
    )


def test_summary_recovers_planted_itemsets_with_exact_metrics(spark):
    rng = random.Random(2)
    planted_itemsets = [(1, 2, 3, 4, 5), (5, 6, 7), (8, 9)]
    baskets = {
        basket_id: {*rng.choice(planted_itemsets), rng.randrange(10, 200)}
        for basket_id in range(200)
    }
    summary = (
        summary_itemsets(make_views_df(spark, baskets), 0.05, 10)
        .orderBy("place")
        .collect()
    )
    assert {tuple(row.itemset) for row in summary} == set(planted_itemsets)

    residual_baskets = [set(items) for items in baskets.values()]
    n_views = sum(map(len, residual_baskets))
    for row in summary:
        matching_baskets = [
            items for items in residual_baskets if items.issuperset(row.itemset)
        ]
        for items in matching_baskets:
            items.difference_update(row.itemset)
        assert (row.n_baskets, row.n_saved) == (
            len(matching_baskets),
            (row.k - 1) * len(matching_baskets) - row.k,
        )
        assert row.explained == pytest.approx(
            1 - sum(map(len, residual_baskets)) / n_views
        )


def test_randomization_preserves_marginals_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(significance, "BASKETS_PER_SHARD", 25)
    baskets = {
        basket_id: set(items)
        for basket_id, items in make_random_baskets(
            3, n_baskets=150, n_items=20
        ).items()
    }
    copies = rows(randomize_baskets(make_baskets_df(spark, baskets), len(baskets), 2))
    assert copies == rows(
        randomize_baskets(
            make_baskets_df(spark, baskets).repartition(7), len(baskets), 2
        )
    )
    for copy_id in range(2):
        randomized = {
            basket_id: set(items) for n, basket_id, items in copies if n == copy_id
        }
        assert randomized != baskets
        assert {basket_id: len(items) for basket_id, items in randomized.items()} == {
            basket_id: len(items) for basket_id, items in baskets.items()
        }
        assert Counter(
            item for items in randomized.values() for item in items
        ) == Counter(item for items in baskets.values() for item in items)


def make_independent_baskets():
    """Return baskets of randomly sampled items. A third are large, which alone makes most pairs frequent."""
    rng = random.Random(4)
    return {
        basket_id: rng.sample(range(24), 16 if basket_id % 3 == 0 else 3)
        for basket_id in range(900)
    }


def test_z_scores_are_standard_normal_when_only_large_baskets_drive_support(spark):
    scores_df = significant_itemsets(
        make_views_df(spark, make_independent_baskets()), 0.13
    )
    n_itemsets, n_significant, mean, stddev = scores_df.selectExpr(
        "count(*)", "count_if(is_surprising)", "avg(z_score)", "stddev(z_score)"
    ).first()
    assert n_itemsets > 100 and n_significant == 0
    assert (mean, stddev) == pytest.approx((0, 1), abs=0.2)


def test_only_true_association_is_significant(spark):
    # Add item 100 to every basket that contains item 0. Its bias toward large baskets is the same as for
    # any other item, so no other pair deviates from the null model.
    baskets = {
        basket_id: [*items, 100] if 0 in items else items
        for basket_id, items in make_independent_baskets().items()
    }
    significance_by_pair = collect_as_dict(
        significant_itemsets(make_views_df(spark, baskets), 0.13).filter("k = 2"),
        value="is_surprising",
    )
    assert len(significance_by_pair) > 100
    assert [
        itemset
        for itemset, is_significant in significance_by_pair.items()
        if is_significant
    ] == [(0, 100)]


def test_randomization_moves_items_across_shards(spark, monkeypatch):
    monkeypatch.setattr(significance, "BASKETS_PER_SHARD", 10)
    copies = rows(
        randomize_baskets(
            make_baskets_df(
                spark, {basket_id: [basket_id] for basket_id in range(100)}
            ),
            100,
            40,
        )
    )
    assert len({(basket_id, items) for _, basket_id, items in copies}) > 100 * 20


def test_copies_are_shuffled_in_packed_batches_and_task_count_scales_with_size(
    spark, monkeypatch, spark_setting
):
    monkeypatch.setattr(significance, "BASKETS_PER_SHARD", 100)
    baskets_df = make_baskets_df(spark, make_independent_baskets())
    expected = rows(randomize_baskets(baskets_df, 900, 5))
    assert {(copy_id, basket_id) for copy_id, basket_id, _ in expected} == {
        (c, b) for c in range(5) for b in range(900)
    }
    monkeypatch.setattr(significance, "ENTRIES_PER_TASK", 3_000)
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def check_and_unpack(packed):
        assert packed.parcels.rdd.getNumPartitions() == 5 * 6_600 / 3_000
        assert packed.parcels.count() < expected.total() / 20
        return packed.rows()

    assert (
        rows(randomize_baskets(baskets_df, 900, 5, finish=check_and_unpack)) == expected
    )


def test_support_counts_match_for_packed_and_unpacked_copies(spark, either_join):
    itemsets = [(0, 1), (1, 2), (0, 1, 3)]
    counter = ItemsetCounter(make_itemsets_df(spark, itemsets))
    baskets_df = make_baskets_df(spark, make_random_baskets(5))
    copies = rows(randomize_baskets(baskets_df, 60, 3))
    expected = Counter(
        (copy_id, itemset)
        for copy_id, _, items in copies
        for itemset in itemsets
        if {*itemset} <= {*items}
    )
    counts_df = randomize_baskets(
        baskets_df, 60, 3, finish=lambda packed: counter.count(packed, per="copy")
    )
    assert (
        rows(counts_df, "copy", "itemset", "support_count")
        == {(*key, n): 1 for key, n in expected.items()}
        != {}
    )
