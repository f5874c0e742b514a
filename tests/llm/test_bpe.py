import base64
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.bpe import ByteTokenizer
from basketry.llm.kernels.pretokens import build_char_class_table, find_piece_starts
from basketry.llm.queries import RANKS_FILE, default_tokenizer
from tests.llm.support import create_test_df, generate_text, with_edge_case_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTER_CLASSES = build_char_class_table()


def reference_encoding(file_name):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.text("''  \n\t\x1c\x85\xa0stremvldS1½é.中\U0001f600́", max_size=14),
        min_size=1,
    )
)
def test_pretokenization_matches_reference_regex(texts):
    utf8_bytes = "".join(texts).encode()
    actual = [
        utf8_bytes[start:stop].decode()
        for start, stop in pairwise(
            find_piece_starts(pa.array(texts), CHARACTER_CLASSES)
        )
    ]
    assert actual == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, member):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert (
        set(
            map(chr, (CHARACTER_CLASSES == CHARACTER_CLASSES[ord(member)]).nonzero()[0])
        )
        ^ set(expected)
        == set()
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoding = reference_encoding(name)
    texts = [
        generate_text(1, 500),
        "It's  we'll\n\n <|endoftext|> 12345",
        "中文" * 300,
        generate_text(2, 900).replace(" ", ""),
    ]
    rows = with_edge_case_rows(
        list(enumerate([*texts, generate_text(3, 300_000), "=" * 999, " " * 200]))
    )

    def build_expected_row(doc_id, text):
        token_ids = encoding.encode_ordinary(text)
        offsets = tuple(
            accumulate(map(len, encoding.decode_tokens_bytes(token_ids)), initial=0)
        )[:-1]
        return doc_id, tuple(token_ids), offsets, text.encode()

    actual = (
        ByteTokenizer.from_file(str(path))
        .round_trip(create_test_df(spark, rows))
        .collect()
    )
    actual = Counter(
        (doc_id, tuple(token_ids), tuple(offsets), bytes(decoded))
        for doc_id, token_ids, offsets, decoded in actual
    )
    assert actual == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_encode_and_decode_compose_and_handle_invalid_input(spark):
    tokenizer = default_tokenizer()
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array('añb', string(X'61FF'), NULL)) AS text")
    decoded_df = texts_df.select(
        tokenizer.decode(tokenizer.encode("text")["token_ids"]).cast("string")
    )
    assert [row[0] for row in decoded_df.collect()] == ["añb", "a�", ""]
    token_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(64, NULL, -1, 99999))) AS ids"
    )
    assert [
        row[0]
        for row in token_ids_df.select(tokenizer.decode("ids").cast("string")).collect()
    ] == ["", "", "a" + "�" * 3]
    assert tokenizer.tokenize(create_test_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="every byte"):
        ByteTokenizer({b"a": 0})
