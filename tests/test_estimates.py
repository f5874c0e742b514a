"""Check that each estimate is within its documented error bound of the exact value."""

import math

import pytest

from basketry.operators import sketches
from basketry.queries import estimates, estimates_sql
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_as_dict, rows, run_sql, make_itemsets_df


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, tmp_path):
    if request.param == "sample":
        return data_root / "sf0.01"
    write_edge_case_tables(tmp_path)
    return tmp_path


def exact(data_dir, statement):
    return run_sql(data_dir, statement)[1]


@pytest.fixture(scope="module")
def multiples(spark):
    """Return views for far more baskets than a sample or sketch retains.

    Basket n contains the divisors of n among 1, 2, 3, 5 and 13.
    """
    return (
        spark.range(300_000)
        .selectExpr("id AS basket_id", "explode(array(1L, 2L, 3L, 5L, 13L)) AS item")
        .filter("basket_id % item = 0")
    )


def test_sampled_support_is_within_error_bound_on_large_input(multiples):
    sampled_df = sketches.sampled_itemsets(multiples)
    assert sampled_df.first().n_baskets < 30_000
    supports = collect_as_dict(sampled_df, value="support")
    assert {(1,), (2,), (3,), (5,), (2, 3), (1, 2, 3)} <= set(supports) and (
        13,
    ) not in supports
    assert all(
        abs(support - 1 / math.prod(itemset)) <= 0.02
        for itemset, support in supports.items()
    )


def test_sketches_stay_small_and_accurate_on_large_audiences(spark, multiples):
    overlap_df = sketches.overlap_sketches(multiples)
    audience_df = sketches.audience_sketches(multiples)
    assert max(len(row.sketch) for row in overlap_df.collect()) <= 256 * 1024
    assert max(len(row.sketch) for row in audience_df.collect()) <= 17 * 1024
    for item, estimate in rows(sketches.estimate_audiences(audience_df)):
        assert estimate == pytest.approx(300_000 / item, rel=0.05)
    for itemset, estimate in rows(
        sketches.estimate_support(
            overlap_df, make_itemsets_df(spark, [[2], [2, 3], [2, 5, 13], [2, 4]])
        )
    ):
        assert estimate == (
            0
            if 4 in itemset
            else pytest.approx(300_000 / math.prod(itemset), abs=0.05 * 150_000)
        )


def test_sampled_itemsets(spark, data_dir):
    exact_supports = dict(exact(data_dir, estimates_sql.EXACT_SUPPORTS))
    estimated_supports = collect_as_dict(
        estimates.sampled_itemsets(spark, data_dir), value="est_support"
    )
    assert {
        itemset for itemset, support in exact_supports.items() if support > 0.12
    } <= set(estimated_supports)
    assert all(
        estimate > 0.1 and abs(estimate - exact_supports[itemset]) <= 0.02
        for itemset, estimate in estimated_supports.items()
    )


def test_heavy_pairs(spark, data_dir):
    exact_rows = exact(data_dir, estimates_sql.EXACT_PAIR_COUNTS)
    exact_counts = {(a, b): count for a, b, count, _ in exact_rows}
    total = exact_rows[0][3]
    estimated_counts = {
        (a, b): estimate
        for a, b, estimate in rows(estimates.approx_heavy_pairs(spark, data_dir))
    }
    assert {
        pair for pair, count in exact_counts.items() if count > 0.005 * total
    } <= set(estimated_counts)
    assert all(
        exact_counts[pair] >= 0.004 * total
        and 0 <= exact_counts[pair] - estimate <= 0.001 * total
        for pair, estimate in estimated_counts.items()
    )


def test_movie_audiences(spark, data_dir):
    exact_counts = {
        (movie_id, period): n
        for movie_id, period, n in exact(data_dir, estimates_sql.EXACT_AUDIENCES)
    }
    estimated_counts = {
        (movie_id, period): n
        for movie_id, period, n in rows(
            estimates.approx_movie_audience(spark, data_dir)
        )
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_candidate_support(spark, data_dir):
    exact_rows = exact(data_dir, estimates_sql.EXACT_CANDIDATE_COUNTS)
    estimated_counts = collect_as_dict(
        estimates.approx_candidate_support(spark, data_dir), value="est_count"
    )
    assert len(estimated_counts) == len(exact_rows)
    for itemset, count, min_item_count, max_item_count in exact_rows:
        assert abs(estimated_counts[itemset] - count) <= (
            max(2, 0.05 * max_item_count) if min_item_count else 0
        )


def test_size_quantiles(spark, data_dir):
    sizes_by_measure = dict(exact(data_dir, estimates_sql.SORTED_SIZES))
    quantiles = rows(estimates.approx_size_quantiles(spark, data_dir))
    assert len(quantiles) == 10
    for measure, per_mille, estimate in quantiles:
        sorted_sizes = sizes_by_measure[measure]
        n = len(sizes_by_measure[measure])
        min_rank = n if per_mille == 1000 else max(1, (per_mille - 1) * n // 1000)
        assert (
            sorted_sizes[min_rank - 1]
            <= estimate
            <= sorted_sizes[min(n, math.ceil((per_mille + 1) * n / 1000)) - 1]
        )
