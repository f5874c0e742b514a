"""Test whether frequent itemsets are explained by basket length and item popularity alone (Gionis et al., 2007)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.kernels.trades import (
    replicate_shards,
    pack_shards,
    generate_random_copies,
    trade_parcels,
)
from basketry.operators.baskets import build_baskets
from basketry.operators.counting import PackedBaskets, ItemsetCounter
from basketry.operators.mining import frequent_itemsets, get_mined_basket_count
from basketry.operators.partitioning import deal, get_task_slots
from basketry.storage.scratch import stash_with_aggregates

BASKETS_PER_SHARD = 4_000
# Number of item entries, summed across baskets, that a task holds in Python memory at once.
ENTRIES_PER_TASK = 4_000_000

_SHARDS_PER_TASK = 64
# A replicating task emits this many chunks of `ENTRIES_PER_TASK` entries, one at a time.
_CHUNKS_PER_TASK = 5


def randomize_baskets(
    baskets: DataFrame,
    n_baskets: int,
    n_copies: int,
    seed: int = 0,
    finish: Callable[[PackedBaskets], DataFrame] = PackedBaskets.rows,
) -> DataFrame:
    """Return randomized copies as ``copy, basket_id, items``, preserving basket lengths and item counts.

    Items are swapped within random shards of a few thousand baskets. Shards are reassigned every few swaps, so any
    two baskets can be paired. The result is independent of partitioning. ``n_baskets`` is only used to size the shards.
    ``finish`` converts the packed copies into the result; a custom callback can avoid unpacking them into rows.
    """
    n_shards = max(1, math.ceil(n_baskets / BASKETS_PER_SHARD))
    randomized = baskets.select("basket_id", "items")
    # All copies share the first two shuffle rounds, diverge in the third, and run the fourth independently.
    for round_index in (0, 1):
        randomized = _trade_within_shards(randomized, n_shards, [seed, round_index])
    return finish(
        _replicate_and_trade(randomized, n_shards, n_copies, [seed, 2], [seed, 3])
    )


def significant_itemsets(
    views: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_copies: int = 20,
    min_z_score: float = 5.0,
    seed: int = 0,
) -> DataFrame:
    """Test each frequent itemset of two or more items against randomized copies of the baskets.

    ``expected_count`` is the itemset's mean count across the copies and ``lift`` is observed / expected.
    ``z_score`` is (observed - expected) divided by the copies' standard deviation, floored at one basket.
    ``p_value`` is the fraction of datasets, including the original, with at least the observed count.
    ``is_surprising`` is true if no copy reaches that count and the z-score exceeds ``min_z_score``, whose
    default accounts for multiple testing across thousands of itemsets.
    """
    if n_copies < 2:
        raise ValueError(f"n_copies must be at least 2, not {n_copies}")
    itemsets = frequent_itemsets(views, min_support).where("k > 1")
    count_per_copy = partial(ItemsetCounter(itemsets).count, per="copy")
    counts = randomize_baskets(
        build_baskets(views),
        get_mined_basket_count(itemsets),
        n_copies,
        seed,
        count_per_copy,
    )
    random_counts = counts.selectExpr("itemset", "double(support_count) AS chance")
    moments = (
        itemsets.join(random_counts, "itemset", "left")
        .fillna(0, ["chance"])
        .groupBy("itemset", "k", "support_count")
        .agg(
            F.expr(f"sum(chance) / {n_copies} AS expected_count"),
            F.expr(
                f"(sum(chance * chance) - pow(sum(chance), 2) / {n_copies}) / {n_copies - 1} AS variance"
            ),
            F.expr("count_if(chance >= support_count) AS n_reaching"),
        )
        .withColumn(
            "z_score",
            F.expr("(support_count - expected_count) / sqrt(greatest(variance, 1))"),
        )
    )
    return moments.selectExpr(
        "itemset",
        "k",
        "support_count",
        "expected_count",
        "try_divide(support_count, expected_count) AS lift",
        "z_score",
        f"(n_reaching + 1) / {n_copies + 1} AS p_value",
        f"n_reaching = 0 AND z_score > {min_z_score} AS is_surprising",
    )


def _assign_shard(copy: int, n_shards: int, seed: list[int]) -> Column:
    """Return a basket's shard ID for the given ``seed``. Each copy gets its own consecutive range of IDs."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(copy), "basket_id"), F.lit(n_shards))
        + copy * n_shards
    )


def _trade_within_shards(
    baskets: DataFrame, n_shards: int, seed: list[int]
) -> DataFrame:
    """Hash-partition the baskets into shards using ``seed``, then swap items within each shard."""

    def randomize_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches)).sort_by("basket_id")
        for items in generate_random_copies(
            shard["items"], 1, [*seed, 0, key[0].as_py()]
        ):
            yield pa.record_batch({"basket_id": shard["basket_id"], "items": items})

    sharded = baskets.withColumn("shard", _assign_shard(0, n_shards, seed))
    shards = deal(
        sharded, "shard", "shard", min_tasks=math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    return shards.applyInArrow(randomize_shard, baskets.schema.toNullable())


def _replicate_and_trade(
    baskets: DataFrame,
    n_shards: int,
    n_copies: int,
    seed: list[int],
    next_seed: list[int],
) -> PackedBaskets:
    """Shard the baskets and generate ``n_copies`` randomized copies, then reshard and randomize each independently.

    Baskets are shuffled in serialized batches, because shuffling one row per basket would cost more than the swaps.
    """
    baskets, n_entries = stash_with_aggregates(baskets, F.sum(F.size("items")))
    n_chunks = n_copies * (n_entries or 0) / ENTRIES_PER_TASK
    task_slots = get_task_slots(baskets.sparkSession)
    n_map_tasks, n_reduce_tasks = (
        max(task_slots, math.ceil(n_chunks / per_task))
        for per_task in (_CHUNKS_PER_TASK, 1)
    )
    next_shards = F.array(
        *(_assign_shard(copy, n_shards, next_seed) for copy in range(n_copies))
    )
    sharded = baskets.withColumn("shard", _assign_shard(0, n_shards, seed))
    arrow_schema = to_arrow_schema(sharded.schema.toNullable())
    chunk_size = ENTRIES_PER_TASK

    def replicate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return pack_shards(
            replicate_shards(batches, n_copies, seed),
            arrow_schema,
            n_copies * n_shards,
            n_reduce_tasks,
            chunk_size,
        )

    shards = sharded.repartitionById(
        n_map_tasks, F.expr(f"int(shard % {n_map_tasks})")
    ).sortWithinPartitions("shard")
    packed = shards.withColumn("next_shards", next_shards).mapInArrow(
        replicate_and_pack, "task INT, parcel BINARY"
    )
    return PackedBaskets(
        packed.repartitionById(n_reduce_tasks, "task"),
        partial(trade_parcels, layout=arrow_schema, n_shards=n_shards, seed=next_seed),
        baskets.selectExpr("0 AS copy", "basket_id", "items").schema.toNullable(),
    )
