import random
import re
from collections import Counter
from statistics import mean

import pytest

from basketry.llm import quality
from basketry.llm.quality import QualityModel
from tests.llm.support import (
    collect_row_counts,
    create_test_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def example(number):
    """Return a (doc_id, text) row. Every third text is low quality: pipe-separated or uppercase with "!!"."""
    text = generate_text(number, 12 + number % 90)
    if number % 3:
        return number, text
    return number, (
        text.replace(" ", " | ") if number % 2 else text.upper().replace(" ", "!! ")
    )


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((number, int(number % 3 > 0)) for number in range(300)),
        (0, 1),
        (1, None),
        (None, 0),
        (9_000, 1),
    ]
    return QualityModel.fit(
        create_test_df(spark, with_edge_case_rows(list(map(example, range(300))))),
        create_test_df(spark, labels, LABEL_SCHEMA),
    )


def test_metrics_match_brute_force(spark, model):
    repeated_ngram = "p q r s t"
    texts = [
        f"{repeated_ngram} {generate_text(1, n_words)} {repeated_ngram}"
        for n_words in (39, 40)
    ] + ["a\n \n \na\na \n\n<b>&\n<b>&\na", repeated_ngram]
    rows = with_edge_case_rows(
        list(enumerate([*texts, generate_text(2, 9), generate_text(2, 10)]))
    )
    report = model.report(create_test_df(spark, rows))
    assert collect_row_counts(report, *report.columns[:7]) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert report.filter("base_failed AND (kept OR grade != 'low')").isEmpty()


def test_filters_unseen_low_quality_documents_and_preserves_columns(spark, model):
    rows = [*map(example, range(1_000, 1_150)), example(1_000), (None, None)]
    docs = create_test_df(spark, rows)
    assert model.keep(docs).columns == docs.columns
    assert collect_row_counts(model.keep(docs), "doc_id", "text") == Counter(
        row for row in rows[:-1] if row[0] % 3
    )


def test_probabilities_are_calibrated_on_noisy_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_SHARD", 600)
    rng = random.Random(0)
    labels = [
        (number, int(rng.random() < (0.8 if number % 3 else 0.2)))
        for number in range(3_000)
    ]
    docs = create_test_df(spark, list(map(example, range(3_000))))
    noisy_model = QualityModel.fit(
        docs, create_test_df(spark, labels, LABEL_SCHEMA), sample_size=2_000
    )
    predictions = noisy_model.report(
        create_test_df(spark, list(map(example, range(5_000, 5_300))))
    ).collect()
    assert mean(
        row.probability for row in predictions if row.doc_id % 3
    ) == pytest.approx(0.8, abs=0.1)
    assert mean(
        row.probability for row in predictions if not row.doc_id % 3
    ) == pytest.approx(0.2, abs=0.1)


def test_save_and_load_preserve_report(spark, model, tmp_path):
    path = str(tmp_path / "model")
    docs = create_test_df(spark, list(map(example, range(1_000, 1_020))))
    model.save(spark, path)
    assert collect_row_counts(
        QualityModel.load(spark, path).report(docs)
    ) == collect_row_counts(model.report(docs))


def test_load_rejects_non_model_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="does not hold a model"):
        QualityModel.load(spark, str(tmp_path / "table"))


def test_handles_empty_input(spark, model):
    assert model.report(create_test_df(spark, [])).isEmpty()
    docs = create_test_df(spark, [example(1), (2, "short")])
    untrained_model = QualityModel.fit(docs, create_test_df(spark, [], LABEL_SCHEMA))
    assert collect_row_counts(
        untrained_model.report(docs), "doc_id", "kept", "probability"
    ) == Counter([(1, True, 0.5), (2, False, 0.5)])
