"""Vectorized word and character operations on a batch of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketry.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = 0x20

# Matches the seed of Spark's xxhash64, so that both produce the same hash for a string.
_SEED = 42
_LONG_WORD_BYTES = 48
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated word bytes, with one space after each word.
        starts: The byte offset of each word in ``data``, followed by the length of ``data``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        source, self._text_starts = flatten_bytes(pad_texts(texts, "", " "))
        word_mask = (source != SPACE) & ((source < 0x09) | (source > 0x0D))
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._source_starts = boundaries[0::2]
        source_stops = boundaries[1::2]
        self.offsets = np.searchsorted(self._source_starts, self._text_starts)
        self.starts = sizes_to_offsets(source_stops - self._source_starts + 1)
        word_mask[source_stops] = True
        self.data = source[word_mask]
        self.data[self.starts[1:] - 1] = SPACE

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized over 8-byte chunks. Long words are hashed individually."""
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        sizes = np.diff(self.starts)
        hashes = _splitmix64(
            uint64_view[self.starts[:-1]] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
        )
        pending = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - byte_offset
            chunk = uint64_view[
                self.starts[pending] + byte_offset
            ] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = _splitmix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        hashes[pending] = self.digests(pending, pending + 1)
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1],
            np.maximum(self.offsets[:-1], self.offsets[1:] - size + 1),
        )

    def digests(self, word_starts: np.ndarray, word_stops: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of each word range, with its words joined by single spaces."""
        data = self.data.tobytes()
        digest = xxhash.xxh64_intdigest
        seed = _SEED
        spans = zip(
            memoryview(self.starts[word_starts]),
            memoryview(self.starts[word_stops] - 1),
        )
        return np.fromiter(
            (digest(data[start:stop], seed) for start, stop in spans),
            np.uint64,
            len(word_starts),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def source_span(
        self, text_index: int, word_start: int, word_stop: int
    ) -> tuple[int, int]:
        """Return the byte span of a word range within its original text."""
        last_word_size = self.starts[word_stop] - self.starts[word_stop - 1] - 1
        base = self._text_starts[text_index]
        return (
            self._source_starts[word_start] - base,
            self._source_starts[word_stop - 1] + last_word_size - base,
        )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets that delimit each text."""
    codepoints = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return codepoints, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data, followed by the total byte length."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def build_character_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Evaluate an Arrow string predicate for every code point. Surrogates are treated as U+FFFD."""
    data = np.frombuffer(
        str(np.arange(0x110000, dtype="<u4"), "utf-32-le", "replace").encode(), np.uint8
    )
    return predicate(
        binary_array(data, character_starts(data)).view(pa.string())
    ).to_numpy(zero_copy_only=False)


def row_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one well-mixed 64-bit hash per row."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijection in which every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
