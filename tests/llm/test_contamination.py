import re
from collections import Counter

from basketry.llm.contamination import (
    PositionalIndex,
    BenchmarkWindows,
    contamination_report,
    remove_contaminated,
)
from tests.llm.support import (
    collect_row_counts,
    create_test_df,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
LONG_ITEM_WORDS = generate_text(500, 30).split()
BENCHMARK = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (2, "Short ÉTÉ item"),
    (10, "short ÉtÉ, item!"),
    (3, "ab " * 14),
    (4, None),
    (5, "?!"),
    (6, "nowhere to be found"),
    (None, "one"),
    (2, "Short ÉTÉ item"),
]
ROWS = with_edge_case_rows(
    [
        (1, f"{generate_text(1, 20)} {'-'.join(LONG_ITEM_WORDS[3:20])}"),
        (2, f"short été item {generate_text(2, 40)}"),
        (3, f"SHORT_ÉTÉ\nitem {generate_text(3, 57)}"),
        (4, f"SHORT_ÉTÉ\nitem {generate_text(3, 58)}"),
        (5, " ".join(LONG_ITEM_WORDS[:12])),
        (6, " ".join([*LONG_ITEM_WORDS[:6], "two more", *LONG_ITEM_WORDS[6:13]])),
        (7, " ".join([*LONG_ITEM_WORDS[:6], "now three more", *LONG_ITEM_WORDS[6:13]])),
        (8, " ".join(LONG_ITEM_WORDS + LONG_ITEM_WORDS[:13])),
    ]
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_report(doc_id, text, slop=2):
    words = extract_terms(text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item in BENCHMARK:
        item = extract_terms(item)
        for window in {
            tuple(item[offset : offset + 13])
            for offset in range(max(1, len(item) - 12))
            if item
        }:
            for start in range(-slop, len(words)) if set(window) <= set(words) else ():
                if start >= 0 and tuple(words[start : start + len(window)]) == window:
                    matched_positions.update(range(start, start + len(window)))
                    exact_ids.add(item_id)
                elif all(
                    word in words[max(pos, 0) : pos + slop + 1]
                    for pos, word in enumerate(window, start)
                ):
                    near_ids.add(item_id)
    sorted_ids = (
        tuple(sorted(ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        next(sorted_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        next(sorted_ids),
    )


def test_report_matches_brute_force_reference(spark, either_join):
    actual = contamination_report(
        create_test_df(spark, ROWS), create_test_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()
    actual = Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in actual
    )
    assert actual == Counter(reference_report(*row) for row in ROWS)
    assert {row[0] for row in actual if row[5]} == {6}


def test_removes_only_contaminated_rows(spark):
    docs_df = create_test_df(spark, ROWS)
    cleaned_df = remove_contaminated(
        docs_df, create_test_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        row for row in ROWS if not reference_report(*row)[4]
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    PositionalIndex.build(
        create_test_df(spark, [(1, "x a b c x x x a x b c x x x b a c")]),
        str(tmp_path / "index"),
    )
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    matches_df = index.search(
        BenchmarkWindows.of(create_test_df(spark, [(1, "A b c")], BENCHMARK_SCHEMA)),
        slop=2,
    )
    assert collect_row_counts(matches_df, "start", "distance") == Counter(
        [(1, 0), (7, 1), (13, 2)]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert contamination_report(
        create_test_df(spark, []), create_test_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    [row] = contamination_report(
        create_test_df(spark, [(1, "a b")]), create_test_df(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert tuple(row) == (1, 2, 0, [], False, [])
