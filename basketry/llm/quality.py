"""Text quality filtering with two heuristic rules and a calibrated classifier.

The rules reject texts that are very short or highly repetitive. The rest are scored by logistic regression on hashed
word 1- and 2-grams and character 2- to 4-grams, with case and punctuation preserved. Tasks train on shards of a
labelled sample, and Spark averages their weights (Zinkevich et al., NIPS 2010). Platt scaling on held-out rows
converts margins to probabilities, so a fixed threshold is comparable across models. Scoring is a single pass over
Arrow batches, with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.kernels.arrays import (
    flatten_bytes,
    row_sums,
    iter_slices,
    struct_array,
)
from basketry.llm.kernels.features import (
    MAX_HASH_BITS,
    SparseRows,
    fit_logistic,
    hashed_counts,
)
from basketry.llm.kernels.texts import Words, code_points, row_hashes
from basketry.llm.model_files import read_model, write_model
from basketry.llm.rows import bounded_sample, clean_text, map_texts, store
from basketry.operators.joins import SizedTable, lookup_join
from basketry.operators.partitioning import deal
from basketry.operators.ranking import top_per_group

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
KEEP_FROM = 0.5
HIGH_FROM = 0.9
ROWS_PER_SHARD = 1_000

_STEPS_PER_SHARD = 10_000
_CALIBRATE_ON_ONE_IN = 4
_MEASURES = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN"""


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights (word buckets, character buckets, then intercept) and Platt scaling parameters."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 8_000,
        bits: int = 18,
    ) -> QualityModel:
        """Train on documents with a ``quality`` of 0 or 1 in ``labels``; conflicting labels resolve to 0.

        At most ``sample_size`` ids are sampled by hash, with one row per id. Word and character n-grams each get
        ``2 ** bits`` buckets. Rows rejected by the rules are excluded, since the classifier never decides their
        outcome. With no training rows, every text gets probability 0.5 and only the rules apply.
        """
        if sample_size < 1 or not 1 <= bits <= MAX_HASH_BITS:
            raise ValueError(
                f"sample_size must be at least 1, and bits from 1 to {MAX_HASH_BITS}"
            )
        labels = labels.select("doc_id", "quality").filter(
            "doc_id IS NOT NULL AND quality IN (0, 1)"
        )
        labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
        labels = store(
            labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = SizedTable.of(
            bounded_sample(labels, sample_size, ["doc_id"]), max_rows=sample_size
        )
        labelled_docs = lookup_join(
            docs.select("doc_id", clean_text("text").alias("text")),
            sampled_labels,
            "doc_id",
        )
        sample = store(
            top_per_group(labelled_docs, ["doc_id"], ["text"], 1).select(
                "text", "label"
            )
        )
        # Split by text hash so that duplicates cannot leak from training into calibration and make it overconfident.
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATE_ON_ONE_IN)) == 0

        model = cls(_fit_weights(sample.filter(~is_holdout), bits))
        holdout = sample.filter(is_holdout).select(
            "label", model._assess().alias("found")
        )
        holdout = holdout.select("label", "found.margin", "found.base_failed").toArrow()
        holdout = holdout.filter(pc.invert(holdout["base_failed"]))
        slope, shift = _fit_platt_scaling(
            holdout["margin"].to_numpy(), holdout["label"].to_numpy()
        )
        return replace(model, slope=slope, shift=shift)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        return cls(**read_model(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new path so that later crawls can be scored consistently."""
        write_model(spark, path, **vars(self))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the metrics below, and ``base_failed, kept, probability, grade`` for each row.

        - ``n_words`` counts the words delimited by ASCII whitespace, and ``word_chars`` counts their code points.
        - ``n_symbols`` counts the characters that are in ``SYMBOLS``.
        - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
        - ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.

        A text fails the base rules if it is null, has fewer than ten words, or has over 20% repeated words.
        It is ``kept`` if it passes them and its ``probability`` of being good is at least 0.5. ``grade`` is high for
        kept texts with a probability of at least 0.9, medium for other kept texts, and low otherwise.
        """
        scored = (
            docs.select("doc_id", self._assess().alias("found"))
            .select("doc_id", "found.*")
            .drop("margin")
        )
        grade = (
            F.when(~F.col("kept"), "low")
            .when(F.col("probability") >= HIGH_FROM, "high")
            .otherwise("medium")
        )
        return scored.withColumn("grade", grade)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `report` marks as ``kept``."""
        return docs.filter(self._assess()["kept"])

    def _assess(self) -> Column:
        weights = self.weights
        slope = self.slope
        shift = self.shift

        def score_batch(texts: pa.Array) -> pa.Array:
            metrics, *feature_groups = _extract_features(
                texts, (len(weights) // 2).bit_length() - 1
            )
            margins = (
                sum(map(SparseRows.dot, feature_groups, np.split(weights[:-1], 2)))
                + weights[-1]
            )
            probabilities = _sigmoid(slope * margins + shift)
            is_kept = ~metrics["base_failed"] & (probabilities >= KEEP_FROM)
            return struct_array(
                **metrics, kept=is_kept, probability=probabilities, margin=margins
            )

        return map_texts(
            "text",
            score_batch,
            f"{_MEASURES}, kept BOOLEAN, probability DOUBLE, margin DOUBLE",
        )


def _fit_weights(train_df: DataFrame, bits: int) -> np.ndarray:
    n_shards = math.ceil(train_df.count() / ROWS_PER_SHARD)
    n_buckets = 1 << bits

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        texts, examples, valid_mask = shard["text"].combine_chunks(), [], []
        for part in iter_slices(texts):
            metrics, word_features, char_features = _extract_features(texts[part], bits)
            valid_mask.extend(~metrics["base_failed"])
            examples += [
                (
                    np.concatenate(
                        [word_row[0], n_buckets + char_row[0], [2 * n_buckets]]
                    ),
                    np.r_[word_row[1], char_row[1], np.float32(1)],
                )
                for word_row, char_row in zip(
                    word_features.rows(), char_features.rows()
                )
            ]
        examples = [
            example for example, is_valid in zip(examples, valid_mask) if is_valid
        ]
        labels = shard["label"].to_numpy()[valid_mask]
        weights = (
            fit_logistic(examples, labels, 2 * n_buckets + 1, _STEPS_PER_SHARD)
            if examples
            else np.zeros(0, "f")
        )
        return pa.table(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = train_df.withColumn(
        "shard", F.pmod(F.hash("text"), F.lit(max(n_shards, 1)))
    )
    shard_weights = deal(sharded, "shard", "shard").applyInArrow(
        fit_shard, "bucket BIGINT, weight FLOAT"
    )
    weight_sums = (
        shard_weights.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(2 * n_buckets + 1, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return weights


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and shift that map margins to log odds. Return the identity mapping if either class is missing."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(labels == 0)
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # The curvature of the logistic loss is at most 1/4, so steps of this size cannot overshoot.
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    for _ in range(2_000):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _extract_features(
    texts: pa.Array, bits: int
) -> tuple[dict[str, np.ndarray], SparseRows, SparseRows]:
    """Return the quality metrics and the unit-normalized word and character n-gram vectors for a batch of texts."""
    words = Words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    byte_offsets = words.starts[words.offsets]
    n_repeat_words = _count_repeat_words(words, hashes)
    metrics = {
        "n_words": n_words,
        "word_chars": row_sums(words.data & 0xC0 != 0x80, byte_offsets) - n_words,
        "n_symbols": row_sums(
            np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8), kind="sort"),
            byte_offsets,
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }
    word_counts = hashed_counts(hashes.astype(np.uint32), words.offsets, (1, 2), bits)
    return (
        metrics,
        word_counts.normalised(),
        hashed_counts(*code_points(texts), (2, 3, 4), bits).normalised(),
    )


def _count_repeat_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = row_hashes(
        [
            words.text_of(starts),
            *(hashes[offset:][starts] for offset in range(REPEAT_WINDOW)),
        ]
    )
    sort_indices = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[sort_indices]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[sort_indices[np.append(duplicate_indices, duplicate_indices + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    lines = lines.flatten()
    has_word = np.diff(flatten_bytes(pc.ascii_trim_whitespace(lines))[1]) > 0
    keys = np.sort(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=len(texts))
