"""Predefined jobs over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.boilerplate import boilerplate_report
from basketry.llm.bpe import ByteTokenizer
from basketry.llm.contamination import contamination_report
from basketry.llm.languages import LanguageModel
from basketry.llm.near_duplicates import near_duplicate_groups
from basketry.llm.ngram_model import NgramModel
from basketry.llm.passages import remove_repeated_passages
from basketry.llm.quality import QualityModel
from basketry.llm.urls import (
    ALLOW,
    BLOCK,
    VERDICT_LIST_SCHEMA,
    UrlRules,
    apply_verdict_list,
)
from basketry.llm.warc import (
    assemble_captures,
    payload_digest,
    read_records,
    resolve_revisits,
    write_archives,
)
from basketry.session import create_small_df
from basketry.storage.scratch import scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
# URL allowlist and blocklist entries for a crawl: (host, path prefix, verdict).
URL_LIST = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(folder: str | None = None) -> ByteTokenizer:
    """Load the 50,000-token vocabulary from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return ByteTokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = NgramModel.fit(docs.filter(_assign_fold(7) != 2))
    held_out = _assign_fold(7).eqNullSafe(2).alias("held_out")
    train_tokens = F.lit(model.n_tokens).cast("bigint")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words shared between documents, and remove them from all but the first document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=50
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds, flagging low-confidence results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(_assign_fold(5) != 0)).predict(docs)
    predictions = predictions.withColumn("held_out", _assign_fold(5).eqNullSafe(0))
    return predictions.selectExpr(
        "doc_id", "held_out", "nearest AS lang_pred", "similarity AS score", "rejected"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return boilerplate_report(
        read_corpus_table(spark, data_dir, "documents"), site="source", min_sites=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the matching items, and whether it is contaminated."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(
        docs, benchmark, window_words=13, min_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``URL_LIST`` labels the pages it matches; rules mined from those classify the rest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdict_list = create_small_df(spark, URL_LIST, VERDICT_LIST_SCHEMA)
    return (
        UrlRules.fit(apply_verdict_list(pages, verdict_list))
        .judge(pages, verdict_list)
        .drop("url")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and report the reassembled capture for each page."""
    folder = output_root or scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    is_response = F.col("record_type") == "response"
    records = read_records(spark, folder).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.expr(
            "bigint(get(filter(fields, field -> field.name = 'page-id'), 0).value) AS page_id"
        ),
        F.when(is_response, F.length("payload").cast("bigint")).alias("n_bytes"),
        F.when(is_response, payload_digest("payload")).alias("digest"),
    )
    return resolve_revisits(assemble_captures(records)).selectExpr(
        "metadata[0].page_id AS page_id",
        "coalesce(response.n_bytes, original.response.n_bytes) AS payload_bytes",
        "coalesce(response.digest, original.response.digest) AS payload_digest",
        "response.record_type",
        "original.metadata[0].page_id AS refers_to",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rules and a classifier trained on ``labels``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(docs, labels).report(docs)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        default_tokenizer(tokenizer_dir)
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "bigint(size(token_ids)) AS n_tokens",
            "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by id hash. Null ids get no fold, so they are neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
