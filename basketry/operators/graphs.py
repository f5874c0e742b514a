"""Iterative graph algorithms that run until convergence. Intermediate results are materialized to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets, explode_baskets
from basketry.operators.joins import SizedTable, lookup_join
from basketry.storage.scratch import stash, stash_with_aggregates

# Up to this many items are removed with an array filter on the materialized baskets, which avoids a shuffle.
MOST_FILTERED_ITEMS = 5_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for edges ``a, b``. A component's ID is its smallest node.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours.
    The hash is reseeded per iteration, so the graph shrinks by a constant factor regardless of its diameter
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = stash(edges.select("a", "b"))
    labels = None
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.expr(
            f"min(struct(xxhash64({iteration}, neighbour), neighbour)).neighbour AS merged"
        )
        node_mapping = SizedTable.of(neighbours.groupBy("node").agg(representative))
        if labels is None:
            labels = node_mapping.rows.withColumnRenamed("merged", "label")
        else:
            labels = _relabel_nodes(labels, node_mapping, "label")
        contracted = _relabel_nodes(
            _relabel_nodes(edges, node_mapping, "a"), node_mapping, "b"
        ).filter("a != b")
        contracted = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, n_edges = stash_with_aggregates(contracted, F.count("*"))
        if not n_edges:
            break
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label").drop("label")


def bipartite_core(views: DataFrame, min_items: int, min_baskets: int) -> DataFrame:
    """Return the baskets of the maximal basket-item subgraph that meets both minimum degrees.

    Every remaining basket has at least ``min_items`` items, and every remaining item is in at least ``min_baskets``
    baskets. Removing an item can disqualify a basket and vice versa, so both are pruned until convergence.
    """
    has_min_items = F.size("items") >= min_items
    materialized = baskets = stash(build_baskets(views).filter(has_min_items))
    dropped_items = []
    while True:
        rare_items = (
            explode_baskets(baskets)
            .groupBy("item")
            .count()
            .filter(F.col("count") < min_baskets)
            .select("item")
        )
        new_rare_items = [
            row.item for row in rare_items.orderBy("item").take(MOST_FILTERED_ITEMS + 1)
        ]
        if not new_rare_items:
            return baskets
        dropped_items += new_rare_items
        if len(dropped_items) <= MOST_FILTERED_ITEMS:
            baskets = materialized.withColumn(
                "items", F.filter("items", lambda item: ~item.isin(dropped_items))
            ).filter(has_min_items)
        else:
            remaining_views = lookup_join(
                explode_baskets(baskets), rare_items, "item", "left_anti"
            )
            materialized = baskets = stash(
                build_baskets(remaining_views).filter(has_min_items)
            )
            dropped_items = []


def _relabel_nodes(df: DataFrame, node_mapping: SizedTable, column: str) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = lookup_join(
        df, node_mapping.select(f"node AS {column}", "merged"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
