"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated first, so any number of exact copies costs one row. The distinct fingerprints are
self-joined on their fuzzy keys, which miss no pair within the maximum distance, and each candidate pair is verified
by its Hamming distance. The join runs inside the tasks over sorted partitions and emits only enough edges to
preserve connectivity, never all pairs in a bucket. The groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.kernels.arrays import concat_ranges
from basketry.llm.kernels.golay import (
    KEY_BITS,
    MAX_DISTANCE,
    fuzzy_keys,
    is_first_table,
)
from basketry.llm.kernels.texts import Words
from basketry.llm.rows import (
    document_key,
    deduplicate_groups,
    map_texts,
    store,
    store_with_size,
)
from basketry.operators.graphs import connected_components
from basketry.operators.joins import lookup_join
from basketry.operators.partitioning import HotKeys, repartition_across_tasks

# To limit skew, larger buckets are split into tiles of this size, and each pair of tiles is joined separately.
TILE_ROWS = 512

# Sample one in this many fingerprints to detect hot buckets. All fingerprints are joined regardless of sampling.
_PROBE_EVERY = 32


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in the XXH64 of more than half of a text's shingles.

    Shingles are windows of consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles all count.
    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, fingerprint, component_id, component_size`` for each row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts without words
    share a group. ``component_id`` is the lowest ``doc_id`` in the connected component, or null if all are null.
    Duplicate rows count towards ``component_size``.
    """
    members = _members(docs, shingle_words, max_distance)
    return members.select("doc_id", "fingerprint", "component_id", "component_size")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: the lowest ``doc_id``, with ties broken by hash."""
    members = _members(docs, shingle_words, max_distance).filter("component_size > 1")
    return deduplicate_groups(
        docs, document_key(), members.selectExpr("key", "key = first_key AS chosen")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    sample = fingerprints.filter(
        F.pmod(F.xxhash64(F.lit("probe"), "fingerprint"), F.lit(_PROBE_EVERY)) == 0
    )
    hot_keys = HotKeys(
        _assign_buckets(sample), ["bucket"], TILE_ROWS, load=F.lit(_PROBE_EVERY)
    )
    bucketed = _assign_buckets(repartition_across_tasks(fingerprints, "fingerprint"))
    if hot_keys:
        tiled = hot_keys.attach(bucketed).withColumns(
            {"own": hot_keys.part_of("fingerprint"), "other": hot_keys.every_part()}
        )
        salt = F.shiftleft(
            F.xxhash64(F.least("own", "other"), F.greatest("own", "other")), KEY_BITS
        )
        bucketed = tiled.select(
            F.col("bucket").bitwiseOR(salt).alias("bucket"), "fingerprint"
        )
    sorted_df = repartition_across_tasks(bucketed, "bucket").sortWithinPartitions(
        "bucket"
    )
    return store(
        sorted_df.mapInArrow(
            partial(_link_sorted_buckets, max_distance=max_distance),
            "a BIGINT, b BIGINT",
        ).distinct()
    )


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return ``key, doc_id, fingerprint, component_id, first_key, component_size`` for each row."""
    hashed_docs = store(
        docs.select(
            document_key(),
            "doc_id",
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("first")
    distinct_df = store(
        hashed_docs.groupBy("fingerprint").agg(first_doc, F.count("*").alias("size"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labelled = distinct_df.join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.filter("size > 1 OR component IS NOT NULL")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first")["doc_id"].alias("component_id"),
        F.min("first")["key"].alias("first_key"),
        F.sum("size").alias("component_size"),
    )
    group_lookup = lookup_join(
        labelled.select("fingerprint", "component"),
        store_with_size(component_stats),
        "component",
    ).drop("component")
    singleton_defaults = {
        "component_id": F.coalesce("component_id", "doc_id"),
        "component_size": F.expr("nvl(component_size, 1)"),
    }
    return lookup_join(
        hashed_docs, store_with_size(group_lookup), "fingerprint", "left"
    ).withColumns(singleton_defaults)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(words.offsets[:-1], words.offsets[:-1] + n_shingles)
    hashes = words.digests(
        shingle_starts,
        np.minimum(shingle_starts + shingle_words, words.offsets[rows + 1]),
    )

    # Build a histogram per byte position first, which takes 8 passes over the hashes instead of 64.
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    rows *= 256
    histograms = (
        np.bincount(rows + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bits_of_byte for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
            np.int64
        )
    )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    def generate_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(fuzzy_keys(batch["fingerprint"].to_numpy())),
                ["bucket", "fingerprint"],
            )

    return fingerprints.mapInArrow(
        generate_bucket_keys, "bucket BIGINT, fingerprint BIGINT"
    )


def _link_sorted_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within sorted buckets. Each batch's last bucket is buffered, since it may continue in the next."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        members = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.split(
            members, np.searchsorted(members[0], members[0, -1:]), axis=1
        )
        yield _link_bucket_members(*complete, max_distance)
    yield _link_bucket_members(*pending, max_distance)


def _link_bucket_members(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs within each bucket, and link each member to the first member of its component."""
    candidates = np.arange(len(buckets))
    offset = 0
    pairs = [np.zeros((2, 0), np.int32)]
    while len(candidates):
        offset += 1
        candidates = candidates[candidates + offset < len(buckets)]
        candidates = candidates[buckets[candidates] == buckets[candidates + offset]]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.array([matches, matches + offset], np.int32))
    src, dst = pairs = np.hstack(pairs)
    src, dst = pairs[
        :, is_first_table(buckets[src], fingerprints[src] ^ fingerprints[dst])
    ]

    roots = np.arange(len(buckets))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    edges = np.array([fingerprints, fingerprints[roots]])[
        :, roots != np.arange(len(roots))
    ]
    return pa.record_batch({"a": edges.min(axis=0), "b": edges.max(axis=0)})
