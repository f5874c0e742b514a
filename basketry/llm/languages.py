"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed 1- to 3-grams of its lowercased letters. Each
language gets several centroids from spherical k-means, since a single mean may not represent all of its registers
and scripts. Prediction takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.kernels.arrays import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    row_sums,
    struct_array,
)
from basketry.llm.kernels.features import (
    MAX_HASH_BITS,
    SparseRows,
    hashed_counts,
    spherical_k_means,
)
from basketry.llm.kernels.texts import (
    SPACE,
    build_character_table,
    code_points,
    pad_texts,
)
from basketry.llm.model_files import read_model, write_model
from basketry.llm.rows import bounded_sample, map_texts, store

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_NGRAM_SIZES = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. Each centroid column has a language and a rejection radius (cosine distance)."""

    letters: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        sample_size: int = 1_000,
        n_centroids: int = 4,
        bits: int = 14,
        outlier_fraction: float = 0.01,
        margin: float = 0.2,
    ) -> LanguageModel:
        """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

        Args:
            train_df: The labelled training data.
            sample_size: Maximum number of training texts per language, sampled by text hash.
            n_centroids: Maximum number of centroids per language.
            bits: Number of feature hash bits. Vectors have ``2 ** bits`` dimensions.
            outlier_fraction: Fraction of each language's texts ignored as outliers when computing its radius.
            margin: Fraction by which a text's cosine similarity may fall below that of the non-outlier training
                texts before it is rejected.
        """
        if min(sample_size, n_centroids, bits) < 1 or bits > MAX_HASH_BITS:
            raise ValueError(
                f"sample_size and n_centroids must be at least 1, and bits from 1 to {MAX_HASH_BITS}"
            )
        letters = build_character_table(pc.utf8_is_alpha)

        def extract_ngrams(texts: pa.Array) -> pa.Array:
            offsets, buckets, counts = _count_ngrams(texts, letters, bits)
            return struct_array(
                buckets=list_array(buckets, offsets), counts=list_array(counts, offsets)
            )

        sample = bounded_sample(
            train_df.select("lang", "text").dropna(),
            sample_size,
            ["text"],
            by=F.col("lang"),
        )
        ngrams_col = map_texts(
            "text", extract_ngrams, "buckets ARRAY<INT>, counts ARRAY<FLOAT>"
        ).alias("ngrams")
        sample = sample.select(
            "lang", F.xxhash64("text").alias("draw"), ngrams_col
        ).select("lang", "draw", "ngrams.*")
        sample = store(sample).filter("size(buckets) > 0")
        n_texts, n_languages = sample.agg(
            F.count("*"), F.count_distinct("lang")
        ).first()
        if n_languages * n_centroids * 4 << bits > MAX_MODEL_BYTES:
            raise ValueError(
                f"{n_languages} languages need fewer centroids or bits to fit a broadcast"
            )

        doc_freqs = np.zeros(1 << bits)
        bucket_counts = (
            sample.select(F.explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .count()
            .toArrow()
        )
        doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + n_texts) / (1 + doc_freqs))).astype(np.float32)

        def fit_centroids(texts: pa.Table) -> pa.Table:
            texts = texts.sort_by("draw")
            buckets, offsets = flatten_lists(texts["buckets"].combine_chunks())
            counts = SparseRows(
                offsets, buckets, flatten_lists(texts["counts"].combine_chunks())[0]
            )
            vectors = _tf_idf(counts, idf).dense(len(idf))
            centroids = spherical_k_means(vectors, n_centroids)
            radius = 1 - (1 - margin) * float(
                np.quantile((vectors @ centroids.T).max(axis=1), outlier_fraction)
            )
            language = texts["lang"][0].as_py()
            return pa.table(
                {
                    "lang": [language],
                    "radius": [radius],
                    "centroids": [centroids.ravel()],
                }
            )

        schema = "lang STRING, radius DOUBLE, centroids ARRAY<FLOAT>"
        model = (
            sample.groupBy("lang")
            .applyInArrow(fit_centroids, schema)
            .toArrow()
            .sort_by("lang")
        )
        values, offsets = flatten_lists(model["centroids"].combine_chunks())
        model = model.drop("centroids").take(
            np.repeat(np.arange(len(model)), np.diff(offsets) >> bits)
        )
        centroids = np.ascontiguousarray(values.reshape(-1, 1 << bits).T)
        return cls(
            letters,
            idf,
            centroids,
            model["lang"].to_pylist(),
            model["radius"].to_numpy(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        params = read_model(spark, path)
        idf = params["idf"]
        languages = params["languages"].tolist()
        centroids = params["centroids"].reshape(len(idf), len(languages))
        return cls(
            build_character_table(pc.utf8_is_alpha),
            idf,
            centroids,
            languages,
            params["radii"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new path, so that it can be reused on unlabelled corpora."""
        languages = np.array(self.languages, str)
        write_model(
            spark,
            path,
            idf=self.idf,
            centroids=self.centroids.ravel(),
            languages=languages,
            radii=self.radii,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, nearest, similarity, rejected, language`` for each row, based only on its text.

        ``nearest`` is the language of the centroid with the highest cosine similarity, with ties broken by name.
        A text outside that language's radius is ``rejected`` and its ``language`` is ``und``. Null texts, texts
        without letters, and all texts if the model is empty are rejected with ``nearest`` ``und`` and similarity 0.
        """
        schema = "nearest STRING, similarity DOUBLE, rejected BOOLEAN"
        pred_col = map_texts(
            "text", partial(_predict_nearest_language, **vars(self)), schema
        )
        pred_df = docs.select("doc_id", pred_col.alias("guess")).select(
            "doc_id", "guess.*"
        )
        return pred_df.withColumn(
            "language",
            F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest")),
        )


def _predict_nearest_language(
    texts: pa.Array,
    letters: np.ndarray,
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: list,
    radii: np.ndarray,
) -> pa.Array:
    vectors = _tf_idf(_count_ngrams(texts, letters, len(idf).bit_length() - 1), idf)
    nearest = np.full(len(texts), len(languages))
    similarity = np.zeros(len(texts))
    for row, (buckets, values) in enumerate(vectors.rows()):
        if len(buckets) and languages:
            cosines = values @ centroids.take(buckets, axis=0)
            nearest[row], similarity[row] = cosines.argmax(), min(cosines.max(), 1)
    return struct_array(
        nearest=pa.array([*languages, UNDETERMINED]).take(nearest),
        similarity=similarity,
        rejected=1 - similarity > np.append(radii, 0)[nearest],
    )


def _count_ngrams(texts: pa.Array, letters: np.ndarray, bits: int) -> SparseRows:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""
    codepoints, offsets = code_points(pad_texts(pc.utf8_lower(texts), " ", " "))
    is_letter = letters.take(codepoints)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    symbols = np.maximum(codepoints * is_letter, SPACE)[keep_mask]
    return hashed_counts(
        symbols, sizes_to_offsets(row_sums(keep_mask, offsets)), _NGRAM_SIZES, bits
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts._replace(
        values=(1 + np.log(counts.values)) * idf.take(counts.buckets)
    ).normalised()
