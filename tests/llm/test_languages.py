from collections import Counter

import pytest

from basketry.llm.languages import LanguageModel
from tests.llm.support import collect_row_counts, create_test_df, generate_text

# The last synthetic language uses two scripts, which a single centroid could not represent.
SYLLABLES = [
    ("aa", ("th", "er", "on", "ing", "st")),
    ("bb", ("sch", "ung", "ä", "ein", "er")),
    ("cc", ("ko", "vi", "da", "nje")),
    ("cc", ("ко", "ви", "да", "ње")),
]
LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "no language"), ("zz", None), ("zz", "123"), ("zz", ""), rows[0]]
    return LanguageModel.fit(
        create_test_df(spark, rows, LABELLED_SCHEMA), sample_size=50
    )


def test_predicts_language_of_held_out_texts(spark, model):
    cases = [
        (lang, generate_text(seed, 30, syllables).upper())
        for lang, syllables in SYLLABLES
        for seed in range(100, 120)
    ]
    cases.append(("bb", generate_text(0, 100_000, SYLLABLES[1][1])))
    predictions = model.predict(
        create_test_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        )
    ).collect()
    assert {row.doc_id: row.language for row in predictions} == {
        doc_id: lang for doc_id, (lang, _) in enumerate(cases)
    }
    assert all(0.5 < row.similarity <= 1 for row in predictions)


def test_fits_multiple_centroids_per_language_and_skips_languages_without_letters(
    model,
):
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert min(Counter(model.languages).values()) > 1


def test_rejects_unknown_language_but_reports_nearest(spark, model):
    [row] = model.predict(
        create_test_df(
            spark, [(1, generate_text(1, 60, ("qu", "er", "pl", "mo", "zy")))]
        )
    ).collect()
    assert row.rejected and row.language == "und" and row.nearest != "und"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "12 ?! \U0001f600")]
    assert collect_row_counts(model.predict(create_test_df(spark, rows))) == Counter(
        (row[0], "und", 0.0, True, "und") for row in rows
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_test_df(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    assert (
        tied_model.predict(create_test_df(spark, [(1, "same text")])).first().language
        == "a"
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    path = str(tmp_path / "model")
    docs = create_test_df(
        spark,
        [
            (doc_id, generate_text(100, 30, syllables))
            for doc_id, (_, syllables) in enumerate(SYLLABLES)
        ],
    )
    model.save(spark, path)
    assert collect_row_counts(
        LanguageModel.load(spark, path).predict(docs)
    ) == collect_row_counts(model.predict(docs))


def test_handles_empty_input(spark, model, tmp_path):
    assert model.predict(create_test_df(spark, [])).isEmpty()
    empty_model = LanguageModel.fit(create_test_df(spark, [], LABELLED_SCHEMA))
    assert (
        empty_model.predict(create_test_df(spark, [(1, "word")])).first().nearest
        == "und"
    )
    empty_model.save(spark, str(tmp_path / "model"))
    assert LanguageModel.load(spark, str(tmp_path / "model")).languages == []
