from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.kernels import chunks
from basketry.llm.kernels.arrays import iter_slices
from basketry.llm.kernels.elias_fano import EliasFano, BitPackedArray
from basketry.llm.kernels.golay import fuzzy_keys, is_first_table, nearby_codewords
from basketry.llm.kernels.ngrams import pack_varints, unpack
from basketry.llm.kernels.texts import Words
from basketry.llm.kernels.trie import Trie, encode_trie
from tests.llm.support import generate_text, split_words

no_deadline = settings(deadline=None)
numbers = st.one_of(st.integers(0, 40), st.integers(0, 2**40))


@no_deadline
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_bit_packed_arrays_and_varints_round_trip(values):
    values = np.array(values, np.int64)
    assert (
        BitPackedArray(BitPackedArray.encode(values))[np.arange(len(values))].tolist()
        == values.tolist()
    )
    offsets = np.array([0, len(values) // 2, len(values)])
    assert (
        unpack(pack_varints(values[:, None], offsets), 1)[:, 0].tolist()
        == values.tolist()
    )


@no_deadline
@given(st.lists(numbers, max_size=300), st.lists(numbers))
def test_elias_fano_round_trips_and_finds_successors(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successor(queries)
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10.1


@no_deadline
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 9, 2**62 + 5]), min_size=1, max_size=4),
        min_size=1,
    )
)
def test_trie_sums_prefix_weights(paths):
    nodes = sorted(
        {tuple(path[:size]) for path in paths for size in range(1, len(path) + 1)}
    )
    weights = {node: 7 * i - 20 for i, node in enumerate(nodes)}
    ngrams = np.array([[*node, 0, 0, 0][:4] for node in nodes])
    trie = Trie(
        encode_trie(ngrams, ngrams[:, 0] % 11, np.array(list(weights.values())))
    )
    windows = np.random.default_rng(0).choice([0, 1, 2, 3, 4, 9, 2**62 + 5], (300, 4))
    windows = np.vstack([windows, ngrams])
    counts, totals = trie.walk(windows)
    assert counts.tolist() == [
        row[0] % 11 * ((row[0],) in weights) for row in windows.tolist()
    ]
    assert totals.tolist() == [
        sum(weights.get(tuple(row[:n]), 0) for n in range(1, 5))
        for row in windows.tolist()
    ]


@no_deadline
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1caé\x00\xa0", max_size=12), min_size=1))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["ignored", *texts])[1:])
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert words.data.tobytes().decode() == "".join(
        f"{word} " for text in texts for word in split_words(text)
    )


def test_word_hashes_are_equal_iff_words_are_equal():
    words = [
        char * size + suffix
        for char in "a\x00"
        for size in range(70)
        for suffix in ("b", "c", "é")
    ] * 2
    hashes = Words(pa.array([" ".join(words), ""])).hashes().tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    )
    assert not len(Words(pa.array([""])).hashes())


def test_slices_respect_row_and_byte_limits():
    assert (
        max(batch.stop - batch.start for batch in iter_slices(pa.array([""] * 10_000)))
        == 4_096
    )
    assert [
        batch.stop
        for batch in iter_slices(pa.array(["x" * 600, None, "x" * 5_000, "x"]), 1_000)
    ] == [2, 3, 4]


def test_gear_hash_matches_rolling_definition():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(chunks.gear_hashes(np.array([byte]))[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert chunks.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    head = generate_text(1, 1_000)
    tail = generate_text(2, 1_000)
    texts = f"{head} {tail}", f"a new start {head} put in {tail}"
    before, after = (
        set(chunks.split_into_chunks(Words(pa.array([text])), 50).digest)
        for text in texts
    )
    assert len(before) > 150
    assert len(before - after) <= 5


def test_words_within_hamming_distance_two_share_nearby_codeword():
    words = np.arange(1 << 11)
    original_keys = np.bitwise_or(
        *(part << shift for part, shift in zip(nearby_codewords(words), (12, 0)))
    )
    for bit_a, bit_b in combinations(range(24), 2):
        positions, indices = nearby_codewords(
            words ^ (1 << bit_a | 1 << bit_b) & (1 << 23) - 1
        )
        assert len(
            np.unique(positions[np.isin(positions << 12 | indices, original_keys)])
        ) == len(words)


def test_fingerprints_within_hamming_distance_four_share_key_in_first_matching_table():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**63), 2**63, 5_000)
    error_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (len(fingerprints), 4)), axis=1
    )
    original_pairs = set(zip(*(column.tolist() for column in fuzzy_keys(fingerprints))))
    original_by_perturbed = dict(
        zip((fingerprints ^ error_masks).tolist(), fingerprints.tolist())
    )
    keys, perturbed = fuzzy_keys(fingerprints ^ error_masks)
    originals = np.array([original_by_perturbed[value] for value in perturbed.tolist()])
    is_first = is_first_table(keys, perturbed ^ originals)
    assert {
        pair[1]
        for pair in zip(keys[is_first].tolist(), originals[is_first].tolist())
        if pair in original_pairs
    } == set(fingerprints)
