"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from basketry.session import create_small_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row count line lines removed site owner digest bounds repeated fingerprint component_id term position "
    "n_words found guess tokens draw stratum share label score kept chosen payload verdict host a.b"
).split()
EDGE_CASE_CHARACTERS = "ÉCOLE École\x0bécole\x1c İI\xa0x \U0001f600\x00"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    EDGE_CASE_CHARACTERS,
    "x" * 70_000,
    "ab " * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(
    seed, n_words, syllables=("th", "er", "on", "An", "re", "é", "ing", "st", "ou")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_edge_case_rows(rows):
    """Return the rows followed by edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    edge_case_rows = [
        (9_000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (rows[1][0], generate_text(-1, 60)),
        (None, rows[2][1]),
        (None, None),
    ]


def create_test_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with extra columns that could collide with operators' internal names."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_row_counts(df, *columns):
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())
