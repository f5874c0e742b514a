"""Byte-level BPE encoding and decoding as column functions, in a single pass with no shuffle.

Each batch of texts is pre-tokenized into pieces with vectorized scans. Distinct pieces are looked up in a per-task
cache, and cache misses are encoded as a batch. Token ids match those produced by tiktoken for the same ranks,
without special tokens.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    struct_array,
)
from basketry.llm.kernels.merges import PairMerger
from basketry.llm.kernels.pretokens import build_char_class_table, find_piece_starts
from basketry.llm.rows import map_texts

_ENCODED_SCHEMA = "token_ids ARRAY<INT>, token_offsets ARRAY<INT>"


class ByteTokenizer:
    """Byte-level BPE tokenizer that uses each token's rank as its id. Serialized to executors with the tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._merger = PairMerger(ranks)
        self._classes = build_char_class_table()

    @classmethod
    def from_file(cls, path: str) -> ByteTokenizer:
        """Load a vocabulary from a driver-local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of ``token_ids`` and ``token_offsets``, the starting byte offset of each token.

        The offsets map any token span back to its source bytes. Null or empty text produces no tokens.
        """
        return map_texts(
            text, lambda texts: struct_array(**self._encode(texts)), _ENCODED_SCHEMA
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. A null list decodes to empty bytes, and a null or unknown id to U+FFFD."""
        return F.arrow_udf(lambda id_lists: self._decode(id_lists), "binary")(token_ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, token_ids, token_offsets`` for each row."""
        return docs.select("doc_id", self.encode("text").alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the `tokenize` columns plus ``decoded``, the result of decoding the ids in the same task."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = self._encode(texts)
            return struct_array(**encoded, decoded=self._decode(encoded["token_ids"]))

        tokens = map_texts(
            "text", encode_and_decode, f"{_ENCODED_SCHEMA}, decoded BINARY"
        )
        return docs.select("doc_id", tokens.alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def _encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, text_starts = flatten_bytes(texts)
        piece_starts = find_piece_starts(texts, self._classes)
        ids, piece_offsets = self._merger.encode(binary_array(data, piece_starts))
        offsets = piece_offsets[np.searchsorted(piece_starts, text_starts)]
        positions = sizes_to_offsets(self._lengths.take(ids))[:-1] - np.repeat(
            text_starts[:-1], np.diff(offsets)
        )
        return {
            "token_ids": list_array(ids, offsets),
            "token_offsets": list_array(positions.astype(np.int32), offsets),
        }

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists, null=-1)
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        data, token_starts = flatten_bytes(
            self._tokens.take(masked_ids).fill_null("�".encode())
        )
        return binary_array(data, token_starts[offsets])
