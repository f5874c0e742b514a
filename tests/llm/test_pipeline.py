"""End-to-end pipeline tests on a synthetic corpus with content for each stage to filter out."""

import pytest

import corpus_pipeline
from basketry.llm.queries import RANKS_FILE
from tests.llm.support import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.llm.test_bpe import reference_encoding

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
FOOTER = "all rights reserved"
ITEM = generate_text(500, 20)
LONG = generate_text(501, 20_000)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)}
TEXTS = [
    *(
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 8 else text)
        for doc_id, text in CLEAN_TEXTS.items()
    ),
    *((100 + i, generate_text(100 + i, 40).replace(" ", " | ")) for i in range(12)),
    *((200 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (300, LONG),
    (301, f"{LONG} more"),
    (302, f"{generate_text(502, 100)} {ITEM}"),
    (20, CLEAN_TEXTS[20]),
    (None, generate_text(503, 60)),
]


def write_tables(spark, folder, texts):
    docs = [
        (doc_id, text, None, f"site {i % 6}", None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in texts[:39]]
    create_test_df(spark, docs, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    create_test_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        str(folder / "labels.parquet")
    )
    create_test_df(spark, [(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        str(folder / "benchmark.parquet")
    )


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, stage_inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_stages_filter_expected_content_and_tokenize_remaining_documents(
    spark, tmp_path, inputs
):
    write_tables(spark, tmp_path, TEXTS)
    token_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoding = reference_encoding(RANKS_FILE)
    expected = CLEAN_TEXTS | {
        0: f"{CLEAN_TEXTS[0]}\n{FOOTER}",
        300: LONG,
        None: TEXTS[-1][1],
    }
    assert {
        row.doc_id: encoding.decode(row.token_ids) for row in token_rows
    } == expected
    assert [docs.count() for docs in inputs.values()] == [len(TEXTS), 35, 35, 33, 32]
    assert all(
        docs.schema == inputs["quality"].schema and docs.inputFiles()
        for docs in inputs.values()
    )
    assert inputs["tokenization"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    spark.range(5).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def run_pipeline(**predicates):
        def make_filter_stage(name):
            return lambda spark, docs, folder: calls.append(name) or docs.filter(
                predicates[name]
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in predicates],
        )
        return sorted(
            row.id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "run")
            ).collect()
        )

    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(
            first="id > 0", second="if(id < 4, true, raise_error('made-up failure'))"
        )
    assert (
        run_pipeline(first="id > 0", second="id < 4")
        == run_pipeline(first="id > 0", second="id < 4")
        == [1, 2, 3]
    )
    assert calls == ["first", "second", "second"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
