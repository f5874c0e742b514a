from datetime import date

import pytest
from pyspark.sql import functions as F

from basketry.functions import measures, sets, text
from basketry.session import create_small_df
from tests.support import rows


def apply(spark, column_fn, values, data_type="STRING"):
    df = create_small_df(
        spark, list(enumerate(values)), f"position INT, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(df.select("position", column_fn(F.col("value"))).collect())
    ]


def test_parse_id_accepts_only_one_to_eighteen_ascii_digits(spark):
    assert apply(spark, text.parse_id, ["07", "0", "9" * 18]) == [7, 0, 10**18 - 1]
    assert set(
        apply(
            spark,
            text.parse_id,
            ["", "-1", "+1", " 1", "1\r", "1 ", "１", "1.0", "1" * 19, None],
        )
    ) == {None}


def test_parse_date_accepts_only_valid_iso_dates(spark):
    assert apply(spark, text.parse_date, ["2024-02-29"]) == [date(2024, 2, 29)]
    assert set(
        apply(
            spark,
            text.parse_date,
            ["2023-02-29", "2024-2-9", "2024-02", "0000-01-01", "2024-02-09 10:00"],
        )
    ) == {None}


@pytest.mark.parametrize("max_size", [None, 3, 40])
def test_contains_all_gives_same_result_with_and_without_unrolling(spark, max_size):
    def is_subset(itemset):
        return sets.contains_all(F.lit([1, 2, 3]), itemset, max_size)

    assert apply(
        spark, is_subset, [[1], [3, 1], [1, 2, 3], [1, 4], [1, 2, 4]], "ARRAY<INT>"
    ) == [True, True, True, False, False]


def test_rule_labels_sort_items_numerically(spark):
    def format_label(items):
        return sets.format_rule(sets.canonical_set(items), F.lit(3))

    assert apply(spark, format_label, [[10, 2, 10]], "ARRAY<BIGINT>") == [
        "[2, 10] -> 3"
    ]


@pytest.mark.parametrize("min_support", [0, 0.003, 0.07, 0.1, 0.29, 0.57, 1])
def test_min_support_count_is_smallest_count_above_threshold(spark, min_support):
    counts_df = spark.range(1, 3_000).select(
        "id", measures.min_support_count(F.col("id"), min_support)
    )
    for n_baskets, min_count in rows(counts_df):
        assert min_count / n_baskets > min_support >= (min_count - 1) / n_baskets


def test_phi_coefficient_does_not_overflow_on_large_counts(spark):
    n = 10**12
    phi = measures.phi_coefficient(
        *(F.lit(count) for count in (n // 2, n // 2, n // 2, n))
    )
    assert spark.range(1).select(phi).first()[0] == pytest.approx(1)
