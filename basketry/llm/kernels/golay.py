"""Fuzzy join keys for 64-bit fingerprints. Any two within Hamming distance 4 share at least one key.

The Golay code has 4,096 codewords of 23 bits. Every 23-bit word is within distance 4 of either one or six
codewords, and two words that differ in at most two bits have one of those codewords in common.

A fingerprint is split into three segments of two halves each. Each hash *table* decodes one segment to the indices
of its nearby codewords and uses two of the other four halves unchanged. With up to four bit errors, at least one of
the 18 tables matches: if a segment has no errors, one of the others has at most two; otherwise no segment has more
than two, and two segments have an error-free half. Keys carry about 33 bits, so about one in twenty million pairs
of unrelated fingerprints collides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
KEY_BITS = 39

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_HALF_STARTS = (0, 11, 22, 33, 43, 54, 64)
_TABLES = [
    (segment, *halves)
    for segment in range(3)
    for halves in combinations([half for half in range(6) if half // 2 != segment], 2)
]
_TABLE_SHIFT = 34


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - 11)
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits, padded with -1."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(23), n)
        ]
    )
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << 11, 6), -1)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_ERROR_PATTERNS = _build_error_patterns()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the codewords within distance 4 of each 23-bit word. Return input indices and 12-bit codeword indices."""
    patterns = _ERROR_PATTERNS[_compute_syndromes(words)]
    rows, columns = np.nonzero(patterns >= 0)
    return rows, (words[rows] ^ patterns[rows, columns]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys, about 96 per fingerprint, and the source fingerprint of each key."""
    decoded = [
        nearby_codewords(_extract_half_segments(fingerprints, 2 * segment, 2))
        for segment in range(3)
    ]
    keys, source_fingerprints = [], []
    for table_id, (segment, first_half, second_half) in enumerate(_TABLES):
        rows, codeword_indices = decoded[segment]
        key_prefixes = (
            table_id << _TABLE_SHIFT
            | _extract_half_segments(fingerprints, first_half) << 23
            | _extract_half_segments(fingerprints, second_half) << 12
        )
        keys.append(key_prefixes[rows] | codeword_indices)
        source_fingerprints.append(fingerprints[rows])
    return np.concatenate(keys), np.concatenate(source_fingerprints)


def is_first_table(keys: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
    """Check whether each key is from the first table guaranteed to match fingerprints whose XOR is ``diff_bits``."""
    error_free = [_extract_half_segments(diff_bits, half) == 0 for half in range(6)]
    decodable = [
        np.bitwise_count(_extract_half_segments(diff_bits, 2 * segment, 2)) <= 2
        for segment in range(3)
    ]
    must_match = np.array(
        [
            decodable[segment] & error_free[first_half] & error_free[second_half]
            for segment, first_half, second_half in _TABLES
        ]
    )
    return must_match.argmax(axis=0) == (keys & (1 << KEY_BITS) - 1) >> _TABLE_SHIFT


def _extract_half_segments(
    fingerprints: np.ndarray, first_half: int, n_halves: int = 1
) -> np.ndarray:
    start = _HALF_STARTS[first_half]
    stop = _HALF_STARTS[first_half + n_halves]
    return fingerprints >> start & (1 << stop - start) - 1
