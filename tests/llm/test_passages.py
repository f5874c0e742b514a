import math
from collections import Counter, defaultdict

import pytest

from basketry.llm.passages import remove_repeated_passages
from tests.llm.support import (
    create_test_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)

PASSAGE = generate_text(1_000, 120).split()
ROWS = with_edge_case_rows(
    [
        (5, f"{generate_text(1, 70)}\n{' '.join(PASSAGE)}\n{generate_text(2, 30)}"),
        (6, "\t\n".join(PASSAGE)),
        (7, generate_text(3, 200)),
        (8, f"{generate_text(4, 80)} {generate_text(4, 80)}"),
        (1, " ".join(PASSAGE[33:78])),
        (9, "ab " * 55),
        (10, " ".join([*PASSAGE[:60], "put in", *PASSAGE[60:]])),
        *(
            (
                20 + n,
                f"{generate_text(n + 20, n)} <{n} {' '.join(PASSAGE[n : 2 * n + 40])} {n}> end",
            )
            for n in range(20)
        ),
    ]
)


def reference_report(rows, min_words):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            doc_ids_by_ngram[ngram].add(math.inf if doc_id is None else doc_id)
    for doc_id, text in rows:
        matches = [
            (start, min(doc_ids_by_ngram[ngram]))
            for start, ngram in enumerate(extract_ngrams(text))
            if len(doc_ids_by_ngram[ngram]) > 1
        ]
        repeated_positions = {
            start + offset for start, _ in matches for offset in range(min_words)
        }
        removed_positions = {
            start + offset
            for start, min_doc_id in matches
            if min_doc_id != doc_id
            for offset in range(min_words)
        }
        remaining_words = tuple(
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        )
        yield doc_id, len(split_words(text)), len(repeated_positions), len(
            removed_positions
        ), frozenset(repeated_positions), remaining_words


def test_repeated_passages_match_brute_force(spark, either_join):
    min_words = 50 if either_join == "broadcast" else 20
    actual = Counter(
        (
            *row[:4],
            frozenset(pos for span in row.repeats for pos in range(*span)),
            tuple(split_words(row.text)),
        )
        for row in remove_repeated_passages(
            create_test_df(spark, ROWS), min_words
        ).collect()
    )
    assert actual == Counter(reference_report(ROWS, min_words))


def test_keeps_first_occurrence_and_preserves_surrounding_whitespace(spark):
    passage = " ".join(PASSAGE[:50])
    rows = [
        (1, f" first\n{passage}"),
        (2, f"é  b\n{passage}\n\tc "),
        (3, None),
        (4, " ".join(PASSAGE[:49])),
    ]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_passages(create_test_df(spark, rows)).collect()
    }
    assert actual == dict(rows) | {2: "é  b\n\n\tc "}


def test_handles_empty_input_and_rejects_too_small_min_words(spark):
    assert remove_repeated_passages(create_test_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(create_test_df(spark, []), 16)
