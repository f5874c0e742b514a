"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Each processes the previous stage's full output, and all but the last keep the columns of ``docs``.
Null, empty and duplicate rows are handled by the underlying operators. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.boilerplate import remove_boilerplate
from basketry.llm.contamination import remove_contaminated
from basketry.llm.near_duplicates import remove_near_duplicates
from basketry.llm.quality import QualityModel
from basketry.llm.queries import default_tokenizer, read_corpus_table
from basketry.llm.rows import store
from basketry.storage.commits import CommitLog
from basketry.storage.scratch import scratch_path

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a classifier trained on the labels, including null and empty texts."""
    _use_small_batches(spark)
    return QualityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources from all but their first document, and drop documents this empties."""
    cleaned_df = remove_boilerplate(docs, site="source", min_sites=5, keep_first=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Texts without words form a single cluster."""
    _use_small_batches(spark)
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark. Texts without words are kept."""
    return remove_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        window_words=13,
        min_percent=5,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids, decoded_sha256`` for each row. A null text has no tokens.

    The digest is computed over the decoded bytes, so consumers can verify the token IDs against the text.
    """
    _use_small_batches(spark)
    tokens_df = default_tokenizer().round_trip(docs)
    return tokens_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes Parquet output, which the next stage reads.

    Outputs are written under ``output_root``, which defaults to a scratch directory. Rerunning with the same root
    skips completed stages, so use a separate root for each corpus. Partially written output is never read.
    """
    commit_log = CommitLog(spark, output_root or scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_id, (stage_name, stage_fn) in enumerate(STAGES):
        if not commit_log.holds(stage_id):
            with commit_log.commit(stage_id) as commit:
                store(stage_fn(spark, docs, sf_dir), f"{commit.path}/{stage_name}")
        docs = spark.read.parquet(commit_log.path(stage_id, stage_name))
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and the operators only process about 1 MB at a time.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
