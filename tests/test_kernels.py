from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.kernels import products, search, splits, trades
from basketry.kernels.sets import ItemsetPage
from tests.support import count_subsets

BASKETS = st.lists(
    st.sets(st.integers(-3, 6), min_size=1, max_size=6).map(sorted),
    min_size=1,
    max_size=140,
)
examples = settings(deadline=None, database=None, derandomize=True, max_examples=60)


def make_sliced_array(baskets):
    """Build an Arrow list array with a non-zero offset, since tasks receive slices of larger arrays."""
    return pa.array([[99], *baskets], pa.list_(pa.int64())).slice(1)


def count_itemsets(baskets, max_size=None):
    return count_subsets(dict(enumerate(baskets)), max_size)


@examples
@given(BASKETS, st.integers(1, 5), st.sampled_from([None, 1, 2, 3]))
def test_find_frequent_itemsets_matches_brute_force(baskets, min_count, max_size):
    with mock.patch.object(search, "_SETS_PER_BATCH", 7):
        batches = list(
            search.find_frequent_itemsets(
                make_sliced_array(baskets), min_count, max_size
            )
        )
    actual = [
        (tuple(sorted(itemset)), n)
        for itemsets, counts in batches
        for itemset, n in zip(itemsets.to_pylist(), counts.to_pylist())
    ]
    assert sorted(actual) == sorted(
        entry
        for entry in count_itemsets(baskets, max_size).items()
        if entry[1] >= min_count
    )


@examples
@given(BASKETS)
def test_itemset_page_counts_support_and_finds_matching_baskets(baskets):
    page = ItemsetPage(
        pa.table({"itemset": [[2, 5], [6], [-1, 2], [-1, 77]], "k": [2, 1, 2, 2]}),
        ["k"],
    )
    batches = pa.table(
        {"basket_id": range(len(baskets)), "items": make_sliced_array(baskets)}
    ).to_batches(70)
    support_counts = {
        tuple(row["itemset"]): row["support_count"]
        for batch in page.count(batches)
        for row in batch.to_pylist()
    }
    assert support_counts == {
        itemset: n
        for itemset, n in count_itemsets(baskets, 2).items()
        if itemset in [(2, 5), (6,), (-1, 2)]
    }
    matching_ids = [
        row["basket_id"]
        for batch in page.holders(batches)
        for row in batch.to_pylist()
        if row["k"] == 2
    ]
    assert matching_ids == [
        index
        for index, items in enumerate(baskets)
        if 2 in items and {-1, 5} & set(items)
    ]


@examples
@given(BASKETS, st.integers(1, 3))
def test_diagonal_tile_emits_each_pair_once(baskets, min_count):
    with mock.patch.object(products, "_PRODUCTS_PER_STEP", 11):
        batches = list(
            products.count_tile_pairs(
                make_sliced_array(baskets), make_sliced_array(baskets), True, min_count
            )
        )
    actual = [
        (tuple(sorted(row[:2])), row[2])
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch))
    ]
    assert sorted(actual) == sorted(
        entry
        for entry in count_itemsets(baskets, 2).items()
        if len(entry[0]) == 2 and entry[1] >= min_count
    )


@examples
@given(BASKETS)
def test_random_copies_preserve_basket_sizes_and_item_counts(baskets):
    for random_copy in trades.generate_random_copies(
        make_sliced_array(baskets), 3, [1]
    ):
        randomized_baskets = random_copy.to_pylist()
        assert [len(set(items)) for items in randomized_baskets] == [
            len(items) for items in baskets
        ]
        assert Counter(sum(randomized_baskets, [])) == Counter(sum(baskets, []))


def test_running_values_carry_across_batches_and_reset_per_split():
    table = pa.table(
        {
            "split": [1, 1, 1, 2, 2, 2],
            "mark": [None, 5, None, None, 7, None],
            "n": [1] * 6,
        }
    )
    for batch_size in range(1, 7):
        batches = (batch.columns for batch in table.to_batches(batch_size))
        result = pa.concat_arrays(list(splits.scan_splits(batches, ["mark"], ["n"])))
        assert result.field("mark").to_pylist() == [None, 5, 5, None, 7, 7]
        assert result.field("n").to_pylist() == [1, 2, 3, 1, 2, 3]


def test_pairs_are_counted_per_chunk_and_summed_across_batches():
    baskets = [[1, 2, 3], [2, 3], [1, 3, 4]]
    batch_iter = iter([pa.record_batch({"items": make_sliced_array(baskets)})] * 10)
    with mock.patch.object(products, "_ENTRIES_PER_CHUNK", 16):
        first_batch = next(products.partial_strips(batch_iter))
        remaining_batches = list(products.partial_strips(batch_iter))
    assert len(remaining_batches) == 4
    strips = pa.Table.from_batches([first_batch, *remaining_batches]).sort_by("one")
    strips = strips.append_column("is_whole", pa.repeat(True, len(strips)))
    pair_counts = pa.Table.from_batches(
        products.sum_pair_strips(strips.to_batches(2))
    ).to_pylist()
    assert sorted(
        ((row["one"], row["other"]), row["support_count"]) for row in pair_counts
    ) == sorted(
        entry for entry in count_itemsets(baskets * 10, 2).items() if len(entry[0]) == 2
    )


@examples
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1), max_size=40))
def test_sort_with_indices_handles_packable_and_oversized_keys(keys):
    sorted_keys, indices = trades._sort_with_indices(np.array(keys, dtype=np.int64))
    assert sorted_keys.tolist() == [keys[index] for index in indices] == sorted(keys)
    assert sorted(indices) == list(range(len(keys)))
