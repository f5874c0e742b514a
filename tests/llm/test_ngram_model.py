import math
import random
from collections import Counter
from pathlib import Path

import pytest

from basketry.llm import ngram_model
from basketry.llm.ngram_model import QUANTUM, NgramModel
from basketry.storage.scratch import checkpoint_folder
from tests.llm.support import (
    collect_row_counts,
    create_test_df,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
    split_words,
)

TRAINING_ROWS = with_edge_case_rows(
    [(doc_id, generate_text(doc_id % 30, 80, ("a", "B", "c"))) for doc_id in range(50)]
)
SCORING_ROWS = [
    *TRAINING_ROWS,
    (100, generate_text(100, 200, ("a", "b", "z"))),
    (101, "never seen"),
]


def tokenize(text):
    return (" start", *split_words(lower_ascii(text)), " end")


class ReferenceModel:
    def __init__(self, texts, order, min_count, discount=0.9):
        sequences = [tokenize(text) for text in texts]
        self.counts = Counter(
            tokens[i : i + n]
            for tokens in sequences
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
        self.words = [
            ngram[0]
            for ngram in self.counts
            if len(ngram) == 1 and ngram != (" start",)
        ]
        self.total = sum(len(tokens) - 1 for tokens in sequences) + len(self.words) + 1
        self.kept = {
            ngram: count - discount
            for ngram, count in self.counts.items()
            if ngram[1:] and count >= min_count
        }
        self.taken, self.order = Counter(), order
        for ngram, discounted_count in self.kept.items():
            self.taken[ngram[:-1]] += discounted_count

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.total
        context_count = self.counts[ngram[:-1]] or 1
        return self.kept.get(ngram, 0) / context_count + (
            1 - self.taken[ngram[:-1]] / context_count
        ) * self.probability(ngram[1:])

    def score(self, text, order):
        tokens = tokenize(text)
        return sum(
            math.log10(self.probability(tokens[max(0, end - order) : end]))
            for end in range(2, len(tokens) + 1)
        )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], 3, 3)
    for context in ((" start",), ("a", "b"), ("unknown", "a")):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_within_quantisation_error(
    spark, either_join, monkeypatch
):
    order, min_count = (3, 3) if either_join == "broadcast" else (4, 1)
    if either_join == "shuffle":
        for name, value in {
            "MOST_CODED_WORDS": 5,
            "TOKENS_PER_TALLY": 1_000,
            "NGRAMS_PER_TRIE": 500,
        }.items():
            monkeypatch.setattr(ngram_model, name, value)
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order, min_count)
    actual = (
        NgramModel.fit(create_test_df(spark, TRAINING_ROWS), order, min_count)
        .score(create_test_df(spark, SCORING_ROWS))
        .collect()
    )
    texts = {(doc_id, len(tokenize(text)) - 1): text for doc_id, text in SCORING_ROWS}
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in SCORING_ROWS
    )
    for row in actual:
        text = texts[row.doc_id, row.n_tokens]
        assert row.n_known == sum(
            (token,) in reference.counts for token in tokenize(text)[1:]
        )
        assert row.base_score == pytest.approx(reference.score(text, 1), rel=1e-9)
        assert row.score == pytest.approx(
            reference.score(text, order), abs=(row.n_tokens + 1) * order * QUANTUM / 2
        )


def test_rare_ngrams_are_not_pruned_by_default(spark):
    texts = ["red green blue", "one two three", "one two three"]
    docs = create_test_df(spark, list(enumerate(texts)))
    reference = ReferenceModel(texts, 3, 1)
    actual = {
        row.doc_id: row.score for row in NgramModel.fit(docs).score(docs).collect()
    }
    expected = {doc_id: reference.score(text, 3) for doc_id, text in enumerate(texts)}
    assert actual == pytest.approx(expected, abs=5 * 3 * QUANTUM / 2)


def test_saved_model_scores_are_independent_of_sharding(spark, tmp_path, monkeypatch):
    docs = create_test_df(spark, TRAINING_ROWS)
    expected = collect_row_counts(
        NgramModel.fit(docs, order=2).score(docs), "doc_id", "score"
    )
    monkeypatch.setattr(ngram_model, "NGRAMS_PER_TRIE", 40)
    NgramModel.fit(docs, order=2, folder=str(tmp_path / "a model"))
    loaded_model = NgramModel.load(spark, str(tmp_path / "a model"))
    assert loaded_model.n_tries > 5
    assert collect_row_counts(loaded_model.score(docs), "doc_id", "score") == expected
    with pytest.raises(FileExistsError):
        NgramModel.fit(docs, folder=str(tmp_path / "a model"))


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = NgramModel.fit(create_test_df(spark, []))
    assert collect_row_counts(
        model.score(create_test_df(spark, [(1, "a b")]))
    ) == Counter([(1, 3, 0, 0.0, 0.0, 1.0)])
    assert model.score(create_test_df(spark, [])).isEmpty()


def test_does_not_materialize_ngram_rows_and_fit_cleans_up_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_model, "NGRAMS_PER_TRIE", 10_000)
    rng = random.Random(1)
    stored_row_counts = []
    original_store = ngram_model.store
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(1_000)
    ]
    docs = create_test_df(spark, list(enumerate(texts)))
    reference = ReferenceModel(texts, 3, 1)

    def store_and_count(df):
        stored_row_counts.append((stored_df := original_store(df)).count())
        return stored_df

    monkeypatch.setattr(ngram_model, "store", store_and_count)
    checkpoint_dir = Path(checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    model = NgramModel.fit(docs)
    assert [path.name for path in set(checkpoint_dir.iterdir()) - existing_paths] == [
        Path(model.folder).name
    ]
    actual = {row.doc_id: row.score for row in model.score(docs).collect()}
    expected = {doc_id: reference.score(text, 3) for doc_id, text in enumerate(texts)}
    assert actual == pytest.approx(expected, abs=42 * 3 * QUANTUM / 2)
    assert max(stored_row_counts) <= len(texts) < len(reference.kept) / 60
