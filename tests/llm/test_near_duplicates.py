from collections import Counter

import numpy as np
import pytest
import xxhash

from basketry.llm import near_duplicates
from basketry.llm.near_duplicates import (
    near_duplicate_groups,
    find_near_duplicate_edges,
    remove_near_duplicates,
)
from basketry.session import create_small_df
from tests.llm.support import (
    collect_row_counts,
    create_test_df,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
    split_words,
)

ROWS = with_edge_case_rows(
    [
        *(
            (50 - i, f"{generate_text(i % 4, 600)} {generate_text(i, i % 9)}")
            for i in range(40)
        ),
        *((100 + i, generate_text(i, i)) for i in range(1, 8)),
        (200, "A b\tC"),
        (201, "a B c "),
    ]
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = Counter(
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    )
    hash_counts = {
        xxhash.xxh64_intdigest(shingle.encode(), 42): count
        for shingle, count in shingles.items()
    }
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_groups():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    components = connected_components(fingerprints, find_near_pairs(fingerprints, 4))
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if other in components[fingerprint]
        ]
        yield doc_id, fingerprint - (fingerprint >> 63 << 64), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def test_groups_match_brute_force(spark, either_join):
    assert collect_row_counts(
        near_duplicate_groups(create_test_df(spark, ROWS))
    ) == Counter(reference_groups())


def test_keeps_exactly_one_row_per_group(spark):
    rows = [*ROWS, ROWS[39], ROWS[42]]
    docs = create_test_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        {(row[2],) for row in reference_groups()}
    )


@pytest.mark.parametrize(("tile_rows", "distance"), [(512, 4), (24, 4), (512, 2)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, monkeypatch, spark_setting, tile_rows, distance
):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", tile_rows)
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, 3).repeat(300)
    fingerprints = set(
        (
            centres ^ np.bitwise_or.reduce(1 << rng.integers(0, 64, (900, 3)), axis=1)
        ).tolist()
    )
    edges = find_near_duplicate_edges(
        create_small_df(
            spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
        ),
        distance,
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert remove_near_duplicates(create_test_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(create_test_df(spark, []), max_distance=5)
