from collections import Counter

from pyspark.sql import functions as F

from basketry.llm.rows import bounded_sample
from tests.llm.support import collect_row_counts, create_test_df

LABELLED_SCHEMA = "lang STRING, text STRING"
DISTINCT_ROWS = [
    (lang, f"{lang} {n}")
    for lang, n_texts in {"de": 200, "en": 200, "fr": 20}.items()
    for n in range(n_texts)
]
ROWS_WITH_DUPLICATES = DISTINCT_ROWS + [("de", "de 0"), ("fr", "fr 0")] * 10_000


def test_duplicates_do_not_affect_sample(spark):
    actual, expected = (
        collect_row_counts(
            bounded_sample(create_test_df(spark, rows, LABELLED_SCHEMA), 50, ["text"]),
            "text",
        )
        for rows in (ROWS_WITH_DUPLICATES, DISTINCT_ROWS)
    )
    assert actual.total() == 50 and actual == expected


def test_duplicates_do_not_affect_stratified_sample(spark):
    actual, expected = (
        collect_row_counts(
            bounded_sample(
                create_test_df(spark, rows, LABELLED_SCHEMA),
                50,
                ["text"],
                by=F.col("lang"),
            ),
            "lang",
            "text",
        )
        for rows in (ROWS_WITH_DUPLICATES, DISTINCT_ROWS)
    )
    assert Counter(lang for lang, _ in actual.elements()) == {
        "de": 50,
        "en": 50,
        "fr": 20,
    }
    assert actual == expected
