"""Cross-document passage deduplication using content-defined chunking.

A gear rolling hash splits each text into chunks of about nine words. Boundaries depend on the content, so an
insertion only shifts nearby boundaries, and identical passages produce identical chunks at any position. Chunks are
grouped by digest, and the copy in the document with the lowest id is treated as the original.

A chunk is shorter than a passage, so each match is confirmed with a digest of the surrounding words. Where that
context differs between copies, at either end of a repeat, the match is resolved word by word. The result is
exact up to 64-bit digest collisions, and documents are never compared pairwise.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.kernels.arrays import (
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    iter_runs,
    struct_array,
)
from basketry.llm.kernels.chunks import GEAR_WORDS, split_into_chunks
from basketry.llm.kernels.texts import Words
from basketry.llm.rows import (
    clean_text,
    document_key,
    map_slices,
    store,
    store_with_size,
)
from basketry.operators.joins import lookup_join, salted_join
from basketry.operators.partitioning import HotKeys

_MATCH_SCHEMA = (
    "key BIGINT, owner BIGINT, digest BIGINT, context BIGINT, low INT, high INT"
)
_REPORT_SCHEMA = """doc_id BIGINT, n_words BIGINT, n_repeated_words BIGINT, n_removed_words BIGINT,
    repeats ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, text STRING"""


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deduplicate passages and return ``doc_id, n_words, n_repeated_words, n_removed_words, repeats, text`` per row.

    A word is *repeated* if it is part of a run of ``min_words`` words that also occurs in a document with a different
    id, ignoring whitespace differences. ``repeats`` lists these runs as zero-based word ranges, with ``stop`` exclusive.
    A run is removed from ``text`` if the other document has a lower id, so each passage is kept in its first document.

    Rows with the same id count as one document, even if they are duplicates, and null ids sort last. Null
    texts stay null, and texts shorter than ``min_words`` words are never modified.
    """
    if min_words <= GEAR_WORDS:
        raise ValueError(f"min_words must be above {GEAR_WORDS}, not {min_words}")
    owner = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("owner")
    texts = docs.select(document_key(), owner, clean_text("text").alias("text"))
    chunk_matches = _find_shared_digests(
        map_slices(
            texts, partial(_build_chunk_rows, min_words=min_words), _MATCH_SCHEMA
        )
    )

    unconfirmed_ranges = store_with_size(
        chunk_matches.filter("NOT confirmed")
        .groupBy("key")
        .agg(_merged(F.lit(True)).alias("bounds"))
    )
    unconfirmed_texts = lookup_join(texts, unconfirmed_ranges, "key")
    passage_matches = _find_shared_digests(
        map_slices(
            unconfirmed_texts,
            partial(_build_passage_rows, min_words=min_words),
            _MATCH_SCHEMA,
        )
    )

    repeats = (
        chunk_matches.filter("confirmed").unionByName(passage_matches).groupBy("key")
    )
    repeats = store_with_size(
        repeats.agg(
            _merged(F.lit(True)).alias("repeated"),
            _merged(F.col("later")).alias("removed"),
        )
    )
    keyed_docs = docs.select(
        document_key(),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return map_slices(
        lookup_join(keyed_docs, repeats, "key", "left"),
        partial(_strip_passages, min_words=min_words),
        _REPORT_SCHEMA,
    )


def _find_shared_digests(matches: DataFrame) -> DataFrame:
    """Return ``key, low, high, later, confirmed`` for rows whose digest occurs in more than one document."""
    matches = store(matches)
    digests = matches.groupBy("digest").agg(
        F.min("owner").alias("original"),
        F.max("owner").alias("last"),
        (F.min("context") == F.max("context")).alias("confirmed"),
        F.count("*").alias("copies"),
    )
    digests = store(digests.filter("original != last").drop("last"))
    hot_keys = HotKeys(digests, ["digest"], load=F.col("copies"))
    joined = salted_join(
        matches.drop("context"), digests.drop("copies"), ["digest"], hot=hot_keys
    )
    return store(
        joined.selectExpr(
            "key", "low", "high", "owner != original AS later", "confirmed"
        )
    )


def _merged(condition: Column) -> Column:
    """Aggregate the disjoint ranges matching ``condition`` into ``[low, high, low, high, ...]``, merging adjacent ones."""
    lows, highs = (
        F.collect_list(F.when(condition, F.col(bound))) for bound in ("low", "high")
    )
    return F.sort_array(
        F.concat(F.array_except(lows, highs), F.array_except(highs, lows))
    )


def _build_chunk_rows(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words(docs["text"])
    chunks = split_into_chunks(words, min_words)
    contexts = words.digests(chunks.low, chunks.high + min_words - 1)
    return _build_match_rows(
        docs, words, chunks.digest, contexts, chunks.low, chunks.high
    )


def _build_passage_rows(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words(docs["text"])
    starts = concat_ranges(*_to_global_bounds(docs["bounds"], words))
    digests = words.digests(starts, starts + min_words)
    return _build_match_rows(
        docs, words, digests, np.zeros_like(digests), starts, starts + 1
    )


def _build_match_rows(
    docs: pa.RecordBatch,
    words: Words,
    digests: np.ndarray,
    contexts: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> pa.RecordBatch:
    """Build match rows, each representing the passages of a text that start at a word index in ``[low, high)``."""
    text_indices = words.text_of(lows)
    columns = {
        "key": docs["key"].take(text_indices),
        "owner": docs["owner"].take(text_indices),
        "digest": digests.view(np.int64),
        "context": contexts.view(np.int64),
        "low": (lows - words.offsets[text_indices]).astype(np.int32),
        "high": (highs - words.offsets[text_indices]).astype(np.int32),
    }
    return pa.record_batch(columns)


def _to_global_bounds(
    merged_ranges: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the per-text ranges from `_merged` to batch-wide word indices."""
    bounds, offsets = flatten_lists(merged_ranges)
    bounds = bounds + words.offsets[offsets_to_row_indices(offsets)]
    return bounds[0::2], bounds[1::2]


def _find_covered_ranges(
    merged_ranges: pa.Array, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word ranges covered by the passages as starts, stops and per-text offsets into those arrays."""
    starts, highs = _to_global_bounds(merged_ranges, words)
    stops = highs + min_words - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (np.diff(words.text_of(starts)) > 0)
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return starts, stops, np.searchsorted(starts, words.offsets)


def _strip_passages(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words(docs["text"].fill_null(""))
    starts, stops, offsets = _find_covered_ranges(docs["repeated"], words, min_words)
    text_starts = words.offsets[offsets_to_row_indices(offsets)]
    removed_starts, removed_stops, removed_offsets = _find_covered_ranges(
        docs["removed"], words, min_words
    )

    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    text_indices = offsets_to_row_indices(removed_offsets)
    for run in iter_runs(text_indices):
        row = text_indices[run.start]
        spans = (
            words.source_span(row, *word_range)
            for word_range in zip(removed_starts[run], removed_stops[run])
        )
        edges = [0, *(edge for span in spans for edge in span), len(texts[row])]
        texts[row] = b"".join(
            texts[row][start:stop] for start, stop in zip(edges[0::2], edges[1::2])
        )
    columns = {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_repeated_words": row_sums(stops - starts, offsets),
        "n_removed_words": row_sums(removed_stops - removed_starts, removed_offsets),
        "repeats": list_array(
            struct_array(start=starts - text_starts, stop=stops - text_starts), offsets
        ),
        "text": pa.array(texts, pa.string()),
    }
    return pa.record_batch(columns)
