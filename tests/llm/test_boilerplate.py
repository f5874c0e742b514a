from collections import Counter

from basketry.llm.boilerplate import (
    boilerplate_report,
    find_boilerplate,
    remove_boilerplate,
)
from tests.llm.support import collect_row_counts, create_test_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
ROWS = [
    (1, "cookies\nfirst\n\nfooter", "a"),
    (2, " cookies\r\nsecond\n\ncookies", "b"),
    (3, "cookies\n", "c"),
    (3, "cookies\n", "c"),
    (3, "same id\ncookies", "c"),
    (None, "footer\ncookies", None),
    (4, "footer\n\nCookies", "b"),
    (5, None, "d"),
    (6, "", "d"),
    (7, "cookies\nlong\n" * 20_000, "a"),
    *((10 + index, "footer", "a") for index in range(30)),
]
EXPECTED_ROWS = [
    (1, 4, 1, "first\n\nfooter"),
    (2, 4, 2, "second\n"),
    (3, 2, 1, ""),
    (3, 2, 1, ""),
    (3, 2, 1, "same id"),
    (None, 2, 1, "footer"),
    (4, 3, 0, "footer\n\nCookies"),
    (5, 0, 0, None),
    (6, 1, 0, ""),
    (7, 40_001, 20_000, "long\n" * 20_000),
    *((10 + index, 1, 0, "footer") for index in range(30)),
]


def test_removes_lines_by_distinct_site_count_not_frequency(spark, either_join):
    assert collect_row_counts(
        boilerplate_report(create_test_df(spark, ROWS, SCHEMA), min_sites=3)
    ) == Counter(EXPECTED_ROWS)


def test_removal_preserves_columns_and_first_occurrence_and_drops_emptied_documents(
    spark,
):
    docs_df = create_test_df(spark, ROWS, SCHEMA)
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        ROWS[0][:2],
        *(
            (doc_id, text)
            for doc_id, _, n_removed, text in EXPECTED_ROWS[1:]
            if text or not n_removed
        ),
    ]
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(expected)


def test_counts_are_exact_near_threshold_despite_sketch_error(spark):
    site_counts = [100, *range(990, 1_011), 5_000]
    lines_df = spark.sql(f"SELECT explode(array{tuple(site_counts)}) AS line")
    lines_df = lines_df.selectExpr("line", "explode(sequence(1L, line)) AS doc_id")
    actual = find_boilerplate(
        lines_df.selectExpr("*", "xxhash64(line, doc_id) AS site"), 1_000, sketch_bits=8
    ).collect()
    assert {row.line: row.exact for row in actual} == {
        n_sites: n_sites < 5_000 for n_sites in site_counts if n_sites >= 1_000
    }
    assert all(row.n_sites == row.line for row in actual if row.exact)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_test_df(spark, [], SCHEMA)).isEmpty()
