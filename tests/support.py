"""Test helpers: small inputs and brute-force reference implementations of what the library computes."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb

from basketry.session import create_small_df

# Five users and four movies, small enough to mine by hand.
TINY_BASKETS = {1: [1, 2, 3, 4], 2: [1, 2, 3, 4], 3: [1], 4: [1, 2, 3, 4], 5: [2, 3, 4]}


def make_random_baskets(seed, n_baskets=60, n_items=9, longest=7):
    """Generate random baskets that may contain duplicates and are skewed towards low item IDs."""
    rng = random.Random(seed)
    weights = [1 / (item + 2) for item in range(n_items)]
    return {
        basket_id: rng.choices(range(n_items), weights, k=rng.randint(1, longest))
        for basket_id in range(n_baskets)
    }


def make_views_df(spark, baskets, item_type="BIGINT"):
    views = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    return create_small_df(spark, views, f"basket_id BIGINT, item {item_type}")


def make_baskets_df(spark, baskets):
    basket_rows = [
        (basket_id, sorted(set(items))) for basket_id, items in baskets.items()
    ]
    return create_small_df(spark, basket_rows, "basket_id BIGINT, items ARRAY<BIGINT>")


def make_itemsets_df(spark, itemsets):
    return create_small_df(
        spark, [(list(itemset),) for itemset in itemsets], "itemset ARRAY<BIGINT>"
    )


def rows(df, *columns):
    """Collect the rows as a Counter of tuples, converting array values to tuples too."""
    collected = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collected
    )


def collect_as_dict(df, key="itemset", value="support_count"):
    """Collect two columns as a dictionary, asserting that the keys are unique."""
    pairs = list(rows(df, key, value).elements())
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def count_subsets(baskets, max_size=None):
    """Return the support count of every itemset that occurs in at least one basket."""
    deduplicated_baskets = [sorted(set(items)) for items in baskets.values()]
    return Counter(
        subset
        for items in deduplicated_baskets
        for size in range(1, (max_size or len(items)) + 1)
        for subset in combinations(items, size)
    )


def count_frequent_itemsets(baskets, min_support, max_size=None):
    return {
        itemset: n
        for itemset, n in count_subsets(baskets, max_size).items()
        if n / len(baskets) > min_support
    }


def audiences(baskets):
    """Map each item to the IDs of the baskets that contain it."""
    basket_ids_by_item = {}
    for basket_id, items in baskets.items():
        for item in items:
            basket_ids_by_item.setdefault(item, set()).add(basket_id)
    return basket_ids_by_item


def format_rating_export(baskets, separator="\n\n"):
    """Format baskets as the text of a rating export."""
    blocks = (
        "\n".join(
            [f"{item}:", *(f"{user_id},3,2024-05-05" for user_id in sorted(user_ids))]
        )
        for item, user_ids in audiences(baskets).items()
    )
    return separator.join(blocks) + "\n"


def read_output_lines(folder):
    """Return the sorted lines of all part files in a directory."""
    return sorted(
        line
        for path in Path(folder).glob("part-*")
        for line in path.read_text().splitlines()
    )


def snapshot_files(folder):
    """Return the modification time and contents of every file under a directory, for change detection."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes(plan):
    """Return the total shuffle bytes written by the exchanges in a physical plan."""
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(index)) for index in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's metrics for each stage it triggers."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    return [
        sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId())
    ]
