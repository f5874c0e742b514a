from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import joins
from basketry.operators.joins import SizedTable, self_join_within_groups, lookup_join
from basketry.operators.partitioning import HotKeys
from basketry.operators.ranking import add_global_rank, top_per_group
from basketry.session import create_small_df
from tests.support import get_physical_plan, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    facts_df = create_small_df(
        spark,
        [(1, 0)] * 70 + [(1, n) for n in range(30)] + [(2, 1), (3, 1), (None, 1)],
        "key INT, value INT",
    )
    lookup_df = create_small_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (9, "c"), (None, "d")],
        "key INT, name STRING",
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert ("_salt" in get_physical_plan(joined_df)) == (either_join == "shuffle")


def test_size_estimate_includes_string_and_array_contents(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    single_row_df = spark.range(1)
    assert SizedTable.of(
        single_row_df.selectExpr("'short' AS name", "array(1, 2) AS items")
    ).fits_broadcast
    for large_value_expr in (
        "repeat('x', 20000)",
        "sequence(1, 2000)",
        "array(repeat('x', 20000))",
    ):
        assert not SizedTable.of(
            single_row_df.selectExpr(f"{large_value_expr} AS value"), max_rows=1
        ).fits_broadcast


def test_loose_max_rows_bound_falls_back_to_measured_size(spark):
    assert SizedTable.of(spark.range(3), max_rows=10**12).fits_broadcast


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salting_splits_hot_key_evenly_and_leaves_other_keys_unsalted(spark, hot_key):
    facts_df = spark.range(9_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 100)
    )
    hot_keys = HotKeys(facts_df, ["key"], 500)
    bucket_counts = rows(
        hot_keys.attach(facts_df).groupBy("key", hot_keys.part_of("id")).count()
    )
    assert max(n for _, _, n in bucket_counts) < 600
    assert all(salt == 0 for key, salt, _ in bucket_counts if key != hot_key)


def test_self_join_within_groups_emits_each_pair_once(spark, either_join):
    groups = {"large": range(14), "small": range(2), "alone": range(1)}
    members_df = create_small_df(
        spark,
        [(name, member) for name, group in groups.items() for member in group],
        "name STRING, member INT",
    )
    expected = Counter(
        (name, *pair)
        for name, group in groups.items()
        for pair in combinations(group, 2)
    )
    assert rows(self_join_within_groups(members_df, ["name"], "member")) == expected


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [F.desc("id")],
        2,
    )
    assert set(rows(top_df)) == {(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)}
    assert "2, Partial" in get_physical_plan(top_df)


def test_global_rank_is_consecutive_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert rows(add_global_rank(spark.range(500), [F.desc("id")])) == Counter(
        (n, 500 - n) for n in range(500)
    )
