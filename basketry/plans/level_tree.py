"""Restartable level-wise mining pipeline, from rating exports to per-level output files.

Each level writes its candidates, filtered baskets, frequent itemsets and rules as text, and the next level reads
only those files. No directory is renamed or deleted, so the pipeline is safe on object stores. Tasks write each
part file directly to its final path. Part file names and contents are deterministic, so a restart completes a
partial level by writing the missing parts. ``iteration_k/_SUCCESS`` is written last and marks a level as complete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import RunStopped
from basketry.functions.measures import (
    DEFAULT_MIN_SUPPORT,
    check_max_size,
    check_min_support,
)
from basketry.kernels.files import read_file_buffer, write_if_absent
from basketry.operators.baskets import (
    build_baskets,
    filter_frequent,
    item_support,
    filter_views_by_items,
    movie_views,
    with_support,
)
from basketry.operators.candidates import generate_candidates
from basketry.operators.counting import ItemsetCounter
from basketry.operators.rules import association_rules
from basketry.sinks import files
from basketry.sinks.results import (
    basket_lines,
    candidate_lines,
    itemset_lines,
    rule_lines,
)
from basketry.sources.lines import Paths
from basketry.sources.ratings import Layout, ParsedRatings, read_rating_files
from basketry.sources.results import read_written_baskets, read_written_itemsets
from basketry.storage.folders import Folder
from basketry.storage.scratch import checkpoint, stash

_RUN_METADATA_FILE = "_run.json"
_ERROR_FIELDS = "line_no, reason, line_text, file_name"


def mine_level_tree(
    spark: SparkSession,
    paths: Paths,
    output_root: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    *,
    max_size: int | None = None,
    layout: Layout = "raw",
    strict: bool = False,
    should_stop: Callable[[int], bool] = lambda level: False,
) -> int:
    """Start or resume a run under ``output_root`` and return its last level.

    Malformed lines are written to ``rejected`` under the root as JSON Lines. Completed levels are skipped, and the
    exports are only read for level 1. ``should_stop`` is called after a level is written but before it is marked
    complete; if it returns True, `RunStopped` is raised.
    """
    check_min_support(min_support)
    check_max_size(max_size)
    root = Folder(spark, output_root)
    if not root.holds(_RUN_METADATA_FILE):
        root.require_empty()
    else:
        _sync_run_metadata(root, min_support=min_support)

    for k in count(1):
        if not root.holds(f"iteration_{k}/_SUCCESS"):
            if k == 1:
                parsed = read_rating_files(
                    spark, paths, layout, strict=strict, ids_only=True
                )
                lines = _build_first_level_lines(parsed, root, min_support)
            else:
                prev_itemsets = read_written_itemsets(
                    spark, root / f"iteration_{k - 1}/itemsets"
                )
                if (n_sets := prev_itemsets.count()) < 2:
                    return k - 1
                lines = _build_next_level_lines(prev_itemsets, n_sets, root, k)
            _write_parts(reduce(DataFrame.unionByName, lines), root)
            if should_stop(k):
                raise RunStopped(f"stopped during level {k}")
            root.touch(f"iteration_{k}/_SUCCESS")
        if k == max_size or not root.holds(f"iteration_{k}/itemsets"):
            return k


def _build_first_level_lines(
    parsed: ParsedRatings, root: Folder, min_support: float
) -> list[DataFrame]:
    views = stash(movie_views(parsed.ratings))
    digest = F.sum(F.xxhash64("basket_id", "item").cast("decimal(38)")).cast("string")
    n_baskets, digest = views.agg(F.count_distinct("basket_id"), digest).first()
    _sync_run_metadata(
        root, min_support=min_support, n_baskets=n_baskets, views_digest=digest
    )
    items = checkpoint(filter_frequent(item_support(views, n_baskets), min_support))
    return [
        itemset_lines(items.selectExpr("array(item) AS itemset", "1 AS k", "support")),
        basket_lines(
            build_baskets(filter_views_by_items(views, items)).withColumn("k", F.lit(1))
        ),
        parsed.faults.selectExpr(
            "'rejected' AS folder", f"to_json(struct({_ERROR_FIELDS})) AS line"
        ),
    ]


def _build_next_level_lines(
    prev_itemsets: DataFrame, n_sets: int, root: Folder, k: int
) -> list[DataFrame]:
    metadata = _sync_run_metadata(root)
    baskets = read_written_baskets(
        prev_itemsets.sparkSession, root / f"iteration_{k - 1}/users"
    )
    counter = ItemsetCounter(generate_candidates(prev_itemsets, n_sets=n_sets))
    itemsets = filter_frequent(
        with_support(counter.count(baskets), metadata["n_baskets"]),
        metadata["min_support"],
    )
    itemsets = checkpoint(itemsets.select(*prev_itemsets.columns))
    return [
        candidate_lines(counter.sets),
        itemset_lines(itemsets),
        rule_lines(
            association_rules(itemsets.union(prev_itemsets)).filter(F.col("k") == k)
        ),
        basket_lines(counter.holders(baskets)),
    ]


def _write_parts(lines: DataFrame, root: Folder) -> None:
    """Write ``folder, line`` rows as sorted part files, hash-partitioned by line content."""
    lines = stash(lines)
    sizes = lines.groupBy("folder").agg(F.sum(F.octet_length("line") + 1)).collect()
    n_parts = (
        F.when(F.col("folder") == folder, math.ceil(size / files.PART_BYTES))
        for folder, size in sizes
    )
    # Exclude the source file name from the hash, so rejected lines stay in the same part file
    # even if the exports are renamed before a restart.
    hash_key = F.substring_index("line", ',"file_name":', 1)
    part_path = F.format_string(
        "%s/part-%06d",
        "folder",
        F.pmod(F.xxhash64(hash_key), F.coalesce(*n_parts, F.lit(1))),
    )
    records = lines.withColumn("file_name", part_path).selectExpr(
        "file_name", "line AS position", "line AS text"
    )
    files.write_files(records, root.path)


def _sync_run_metadata(root: Folder, **expected: float | str | None) -> dict:
    """Return the run metadata. The first call stores ``expected``; later calls raise if their values don't match."""
    metadata_path = f"{root.address()}/{_RUN_METADATA_FILE}"
    write_if_absent(metadata_path, [json.dumps(expected).encode()])
    metadata = json.loads(read_file_buffer(metadata_path).to_pybytes())
    if not expected.items() <= metadata.items():
        raise ValueError(f"{root.path} holds a run with {metadata}, not {expected}")
    return metadata
