"""Distributed n-gram language model for scoring texts, with a size that scales with the corpus.

A text is tokenized into its words, with A-Z lowercased, plus one end token. Words are identified by 62-bit hashes.
Unigrams use add-one smoothing, and higher-order n-grams use interpolated absolute discounting. Nothing is pruned
unless ``min_count`` is above 1, in which case the mass of rarer n-grams also goes to the lower-order context.

The model is stored as a folder of size-bounded Elias-Fano tries. No machine loads the whole model: each window of a
text is routed to the one trie that contains its prefixes. To make a single lookup sufficient, each node stores its
smoothed log probability in telescoped form (Heafield, Koehn and Lavie, EMNLP 2012): minus the back-off estimate,
plus its own back-off weight. The values of all n-grams in a text then sum to the text's log probability.

A corpus has more distinct n-grams than tokens, so n-grams are never materialized as rows. They are shuffled in packed
blocks, one per sender and receiver, and are counted and smoothed in the shard that becomes their trie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.kernels.files import read_file_buffer, write_if_absent
from basketry.llm.kernels.arrays import (
    list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    iter_runs,
    iter_slices,
)
from basketry.llm.kernels.ngrams import (
    END,
    START,
    CodeBook,
    pack_varints,
    zigzag_decode,
    tally,
    hash_tokens,
    unpack,
    zigzag_encode,
)
from basketry.llm.kernels.smoothing import CountedShard, n_statistics
from basketry.llm.kernels.trie import Trie, encode_trie
from basketry.llm.rows import clean_text, document_key, map_slices, store
from basketry.operators.partitioning import deal, get_task_slots
from basketry.session import create_small_df
from basketry.storage.folders import Folder
from basketry.storage.scratch import scratch_path, scratch_scope

# These three limits only affect the execution plan, never the scores.
MOST_CODED_WORDS = 1 << 20
TOKENS_PER_TALLY = 1_000_000
NGRAMS_PER_TRIE = 1_500_000

# Quantization step for the stored log10 values.
QUANTUM = 1 / 128

_SLICE_BYTES = 2 << 20
# Number of scoring passes. Each pass frees its shuffle files before the next one starts.
_TURNS = 3
_SHARDS_PER_TASK = 16
_SPREAD = 4
_PRIME = 2_654_435_761


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in ``folder``, trained on ``n_tokens`` tokens with ``n_distinct`` distinct values."""

    folder: str
    order: int
    n_tries: int
    n_tokens: int
    n_distinct: int
    book: CodeBook

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        min_count: int = 1,
        discount: float = 0.9,
        folder: str | None = None,
    ) -> NgramModel:
        """Count all n-grams in the texts and write the model to an empty ``folder`` (a scratch path by default).

        A null or empty text contributes one end token, and duplicate rows are each counted. With no documents,
        the vocabulary contains only the unknown token and every text scores 0.
        """
        if order < 2 or min_count < 1 or not 0 < discount < 1:
            raise ValueError(
                "order must be at least 2, min_count at least 1, and discount between 0 and 1"
            )
        spark = docs.sparkSession
        target = Folder(spark, folder or scratch_path(spark, "model"))
        target.require_empty()
        texts = docs.select(clean_text("text").alias("text"))

        with scratch_scope(spark):
            token_counts = _count_tokens(texts)
            n_tokens, n_distinct, min_coded_count = _compute_token_stats(token_counts)
            token_counts.filter(
                f"count >= {min_coded_count} AND token > {END}"
            ).write.parquet(target / "words")
        book = _read_codebook(spark, target / "words")

        n_tries = max(
            get_task_slots(spark), math.ceil((order - 1) * n_tokens / NGRAMS_PER_TRIE)
        )
        with scratch_scope(spark):
            shards = _ShardedCounts(
                Folder(spark, scratch_path(spark, "counts")).address(), order, n_tries
            )
            store(shards.count(texts, book, min_count))
            store(
                shards.smooth(
                    spark, discount, n_tokens + n_distinct + 1, target.address()
                )
            )
        settings = [(order, n_tries, n_tokens, n_distinct)]
        schema = "order INT, n_tries INT, n_tokens BIGINT, n_distinct BIGINT"
        create_small_df(spark, settings, schema).write.parquet(target / "settings")
        return cls(target.address(), *settings[0], book)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model written by `fit`."""
        source = Folder(spark, folder)
        settings = spark.read.parquet(source / "settings").first()
        return cls(source.address(), *settings, _read_codebook(spark, source / "words"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its unquantized log10
        probability under the add-one unigram model. ``n_known`` counts the tokens seen in training. A null or
        empty text is scored as a single end token.
        """
        doc_splits = (
            docs.filter(F.pmod(document_key(), F.lit(_TURNS)) == split_id)
            for split_id in range(_TURNS)
        )
        totals = reduce(
            DataFrame.union, (store(self._totals(split)) for split in doc_splits)
        )
        unknown_log_prob = F.col("n_tokens") * -math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        scored = totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (unknown_log_prob + F.col("counted")).alias("base_score"),
            (unknown_log_prob + F.col("quanta") * QUANTUM).alias("score"),
        )
        return scored.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))

    def _totals(self, docs: DataFrame) -> DataFrame:
        """Compute per-document totals by sending one block of windows per slice and trie, then summing the responses."""
        # Sort so that a retried task produces the same slice boundaries and slice ids.
        texts = docs.select("doc_id", "text", document_key()).sortWithinPartitions(
            "key"
        )
        texts = texts.select(
            "doc_id",
            clean_text("text").alias("text"),
            F.monotonically_increasing_id().alias("row"),
        )
        block_exprs = (
            "row AS slice",
            "0 AS trie",
            "0 AS size",
            "X'' AS gaps",
            "X'' AS values",
            "array(doc_id) AS doc_ids",
        )
        schema = texts.selectExpr(*block_exprs).schema.toNullable()
        build_requests = partial(
            _build_lookup_requests,
            book=self.book,
            order=self.order,
            n_tries=self.n_tries,
        )
        # Rebalance to handle skew: requests for a hot trie are split across as many tasks as needed.
        requests = map_slices(texts, build_requests, schema, _SLICE_BYTES).hint(
            "rebalance", "trie"
        )
        responses = requests.sortWithinPartitions("trie").mapInArrow(
            partial(_process_lookup_requests, folder=self.folder), schema
        )
        totals_schema = StructType.fromDDL(
            "n_tokens BIGINT, n_known BIGINT, counted DOUBLE, quanta BIGINT"
        )
        return responses.groupBy("slice").applyInArrow(
            _aggregate_scores,
            StructType([texts.schema["doc_id"], *totals_schema]).toNullable(),
        )


@dataclass(frozen=True)
class _ShardedCounts:
    """Intermediate n-gram counts, stored in a scratch ``folder`` with one file per trie."""

    folder: str
    order: int
    n_tries: int

    def count(self, texts: DataFrame, book: CodeBook, min_count: int) -> DataFrame:
        """Build the job that writes the count files. Slices are pre-aggregated before the shuffle to avoid hot keys."""
        max_buffered_rows = 2 * TOKENS_PER_TALLY

        def count_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
            windows = book.windows(docs["text"], self.order)[0]
            table = tally(windows, np.ones(len(windows), np.int64))[0]
            sort_indices, trie_ids, bounds = _group_by_trie(
                _assign_tries(table, self.n_tries), self.n_tries
            )
            return pa.record_batch(
                {
                    "trie": trie_ids,
                    "windows": pack_varints(table.take(sort_indices, axis=0), bounds),
                }
            )

        def count_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            trie_id = key[0].as_py()
            split_words = np.arange(1, _SPREAD * self.n_tries)
            # A word split across tries gets a node in each one, even those with no continuation of it in training.
            tables = [
                np.pad(
                    split_words[self._starts_in(split_words, trie_id), None],
                    ((0, 0), (0, self.order)),
                )
            ]
            n_buffered = 0
            for blocks in (
                batch["windows"][part]
                for batch in batches
                for part in iter_slices(batch["windows"])
            ):
                tables.append(unpack(blocks, self.order + 1))
                n_buffered += len(tables[-1])
                if n_buffered > max_buffered_rows:
                    tables, n_buffered = [_merge_counts(tables)], 0
            table = np.concatenate(tables)
            content = CountedShard.of(table[:, :-1], table[:, -1], min_count).encode()
            write_if_absent(self._file(trie_id), [content])
            yield pa.record_batch({"n_bytes": [len(content)]})

        partial_counts = map_slices(
            texts, count_slice, "trie INT, windows BINARY", _SLICE_BYTES
        )
        partial_counts = partial_counts.union(
            self._numbers(texts.sparkSession).selectExpr("trie", "X''")
        )
        return deal(
            partial_counts, "trie", "trie", min_tasks=self._n_tasks
        ).applyInArrow(count_shard, "n_bytes BIGINT")

    def smooth(
        self, spark: SparkSession, discount: float, total: int, target: str
    ) -> DataFrame:
        """Build the job that writes the tries. Each shard fetches its missing statistics from the others in one round."""

        def request_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trie_id in (
                trie_id for batch in batches for trie_id in batch["trie"].to_pylist()
            ):
                for depth, ngrams in enumerate(self._read(trie_id).needs()):
                    rows, trie_ids, bounds = self._route(ngrams)
                    requester_ids, depths = (
                        np.full(len(trie_ids), value, np.int32)
                        for value in (trie_id, depth)
                    )
                    sizes = np.diff(bounds).astype(np.int32)
                    packed = pack_varints(ngrams.take(rows, axis=0), bounds)
                    yield pa.record_batch(
                        [trie_ids, requester_ids, depths, sizes, packed], column_names
                    )

        def look_up_stats(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard = self._read(key[0].as_py())
            for batch in (
                batch[part]
                for batch in batches
                for part in iter_slices(batch["values"], _SLICE_BYTES)
            ):
                for depth in batch["depth"].unique().to_pylist():
                    requests = batch.filter(batch["depth"].to_numpy() == depth)
                    stats = shard.statistics(unpack(requests["values"], depth + 1))
                    packed = pack_varints(
                        stats, sizes_to_offsets(requests["size"].to_numpy())
                    )
                    yield requests.select(column_names[:-1]).append_column(
                        "values", packed
                    )

        def write_trie(key: tuple[pa.Scalar, ...], responses: pa.Table) -> pa.Table:
            trie_id = key[0].as_py()
            responses = responses.sort_by("trie")
            stats = []
            shard = self._read(trie_id)
            for depth, ngrams in enumerate(shard.needs()):
                blocks = (
                    responses["values"]
                    .combine_chunks()
                    .filter(responses["depth"].to_numpy() == depth)
                )
                rows, partial_stats = self._route(ngrams)[0], unpack(
                    blocks, n_statistics(depth, self.order)
                )
                stats.append(
                    np.column_stack(
                        [
                            np.bincount(rows, column, len(ngrams))
                            for column in partial_stats.T
                        ]
                    )
                )
            unigram_counts, weights = shard.weights(stats, discount, total)
            counts = np.zeros(len(weights), np.int64)
            counts[: len(unigram_counts)] = unigram_counts * self._starts_in(
                shard.paths[0], trie_id
            )
            content = encode_trie(
                shard.grams(), counts, np.rint(weights / QUANTUM).astype(np.int64)
            )
            write_if_absent(_trie_path(target, trie_id), [content])
            return pa.table({"n_ngrams": [len(weights)], "n_bytes": [len(content)]})

        schema = StructType.fromDDL(
            "trie INT, asker INT, depth INT, size INT, values BINARY"
        )
        column_names = schema.names
        group_by_shard = partial(deal, min_tasks=self._n_tasks)
        responses = group_by_shard(
            self._numbers(spark).mapInArrow(request_stats, schema), "trie", "trie"
        ).applyInArrow(look_up_stats, schema)
        return group_by_shard(responses, "asker", "asker").applyInArrow(
            write_trie, "n_ngrams BIGINT, n_bytes BIGINT"
        )

    def _route(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group n-grams by the trie that counted them (see `_group_by_trie`). A unigram goes to each of its tries."""
        if ngrams.shape[1] > 1:
            return _group_by_trie(_assign_tries(ngrams, self.n_tries), self.n_tries)
        first_trie, n_splits = _trie_ranges_for_words(ngrams[:, 0], self.n_tries)
        sort_indices, trie_ids, bounds = _group_by_trie(
            concat_ranges(first_trie, first_trie + n_splits) % self.n_tries,
            self.n_tries,
        )
        return (
            offsets_to_row_indices(sizes_to_offsets(n_splits))[sort_indices],
            trie_ids,
            bounds,
        )

    def _starts_in(self, words: np.ndarray, trie_id: int) -> np.ndarray:
        first_trie, n_splits = _trie_ranges_for_words(words, self.n_tries)
        return (trie_id - first_trie) % self.n_tries < n_splits

    @property
    def _n_tasks(self) -> int:
        return math.ceil(self.n_tries / _SHARDS_PER_TASK)

    def _numbers(self, spark: SparkSession) -> DataFrame:
        return spark.range(
            0, self.n_tries, 1, max(get_task_slots(spark), self._n_tasks)
        ).selectExpr("int(id) AS trie")

    def _read(self, trie_id: int) -> CountedShard:
        return CountedShard.decode(read_file_buffer(self._file(trie_id)), self.order)

    def _file(self, trie_id: int) -> str:
        return f"{self.folder}/counts-{trie_id:07d}.parquet"


def _build_lookup_requests(
    docs: pa.RecordBatch, book: CodeBook, order: int, n_tries: int
) -> pa.RecordBatch:
    """Pack the windows of a slice into one request block per trie.

    ``gaps`` holds the delta-encoded index of each window's text within the slice. Only the first block carries the
    document ids.
    """
    windows, offsets = book.windows(docs["text"], order)
    sort_indices, trie_ids, bounds = _group_by_trie(
        _assign_tries(windows, n_tries), n_tries
    )
    text_indices = offsets_to_row_indices(offsets)[sort_indices].astype(np.int64)
    gaps = np.diff(text_indices, prepend=0)
    gaps[bounds[:-1]] = text_indices[bounds[:-1]]
    columns = {
        "slice": pa.repeat(docs["row"][0], len(trie_ids)),
        "trie": trie_ids,
        "size": np.diff(bounds).astype(np.int32),
        "gaps": pack_varints(gaps[:, None], bounds),
        "values": pack_varints(windows.take(sort_indices, axis=0), bounds),
        "doc_ids": list_array(
            docs["doc_id"], np.append(0, np.full(len(trie_ids), len(docs)))
        ),
    }
    return pa.record_batch(columns)


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Replace each window with its first word's count and the window's weight. Each task loads one trie at a time."""
    trie_id, trie = None, None
    for batch in batches:
        for run in (batch[part] for part in iter_runs(batch["trie"].to_numpy())):
            if run["trie"][0].as_py() != trie_id:
                trie_id = run["trie"][0].as_py()
                trie = Trie(read_file_buffer(_trie_path(folder, trie_id)))
            yield from (
                _query_trie(trie, run[part])
                for part in iter_slices(run["values"], _SLICE_BYTES)
            )


def _query_trie(trie: Trie, requests: pa.RecordBatch) -> pa.RecordBatch:
    counts, quantized_weights = trie.walk(unpack(requests["values"], trie.order))
    packed = pack_varints(
        np.column_stack([counts, zigzag_encode(quantized_weights)]),
        sizes_to_offsets(requests["size"].to_numpy()),
    )
    return requests.set_column(
        requests.schema.get_field_index("values"), "values", packed
    )


def _aggregate_scores(answers: pa.Table) -> pa.Table:
    """Sum the lookup results for each text in a slice. The start marker has a window but is not counted as a token."""
    doc_ids = answers["doc_ids"].combine_chunks().flatten()
    sizes = answers["size"].to_numpy()
    cumulative_gaps = sizes_to_offsets(
        unpack(answers["gaps"].combine_chunks(), 1)[:, 0]
    )
    text_indices = cumulative_gaps[1:] - np.repeat(
        cumulative_gaps[sizes_to_offsets(sizes)[:-1]], sizes
    )
    counts, encoded_weights = unpack(answers["values"].combine_chunks(), 2).T
    columns = {
        "doc_id": doc_ids,
        "n_tokens": np.bincount(text_indices) - 1,
        "n_known": np.bincount(text_indices, counts > 0).astype(np.int64),
        "counted": np.bincount(text_indices, np.log10(counts + 1)),
        "quanta": np.bincount(text_indices, zigzag_decode(encoded_weights)).astype(
            np.int64
        ),
    }
    return pa.table(columns)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``token, count`` for each distinct token, always including a row for the start marker."""

    def count_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
        tokens, counts = np.unique(hash_tokens(docs["text"])[0], return_counts=True)
        return pa.record_batch({"token": tokens, "count": counts})

    schema = "token BIGINT, count BIGINT"
    partial_counts = map_slices(texts, count_slice, schema, 4 * _SLICE_BYTES)
    partial_counts = partial_counts.unionByName(
        create_small_df(texts.sparkSession, [(START, 0)], schema)
    )
    return store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))


def _compute_token_stats(token_counts: DataFrame) -> tuple[int, int, int]:
    """Return the total token count, the distinct token count, and the minimum count to qualify for a short code."""
    bands = token_counts.filter(f"token != {START}").groupBy(
        F.expr("floor(4 * log2(count))").alias("band")
    )
    agg_exprs = F.sum("count"), F.count("*"), F.min("count")
    n_tokens = 0
    n_distinct = 0
    min_coded_count = 2**62
    for _, band_total, band_distinct, band_min in sorted(
        bands.agg(*agg_exprs).collect(), reverse=True
    ):
        n_tokens = n_tokens + band_total
        n_distinct = n_distinct + band_distinct
        if n_distinct <= MOST_CODED_WORDS:
            min_coded_count = band_min
    return n_tokens, n_distinct, min_coded_count


def _read_codebook(spark: SparkSession, path: str) -> CodeBook:
    words = (
        spark.read.parquet(path)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    return CodeBook(words["token"].to_numpy())


def _merge_counts(tables: list[np.ndarray]) -> np.ndarray:
    table = np.concatenate(tables)
    return tally(table[:, :-1], table[:, -1])[0]


def _trie_ranges_for_words(
    words: np.ndarray, n_tries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first trie id and the number of tries that hold the n-grams starting with each word.

    The word of rank ``r`` accounts for at most ``1 / r`` of all tokens, so it is split across tries in that proportion.
    """
    return words % n_tries * _PRIME % n_tries, np.clip(
        _SPREAD * n_tries // words, 1, n_tries
    )


def _assign_tries(ngrams: np.ndarray, n_tries: int) -> np.ndarray:
    """Return each n-gram's trie id. The first word determines a range of tries and the second selects one of them."""
    first_trie, n_splits = _trie_ranges_for_words(ngrams[:, 0], n_tries)
    return (first_trie + ngrams[:, 1] % n_splits) % n_tries


def _group_by_trie(
    trie_ids: np.ndarray, n_tries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort rows by trie, the trie id of each group, and the group offsets."""
    sort_indices = np.argsort(
        trie_ids.astype(np.min_scalar_type(n_tries)), kind="stable"
    )
    bounds = run_offsets(trie_ids[sort_indices])
    return sort_indices, trie_ids[sort_indices[bounds[:-1]]].astype(np.int32), bounds


def _trie_path(folder: str, trie_id: int) -> str:
    return f"{folder}/trie-{trie_id:07d}.bin"
