"""Tests for reading and writing WARC files. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from basketry.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import collect_row_counts, create_test_df

SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
PAGES = [
    (1, "http://a.test/x y\r\nWARC-Type: no", WARC_LIKE_PAYLOAD),
    (2, "http://a.test/2", WARC_LIKE_PAYLOAD),
    (None, "http://a.test/3", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "no scheme", ""),
    (5, "http://a.test/5", "twice"),
    (5, "http://a.test/5", "twice"),
    (5, "http://a.test/5", "long " * 2_000_000),
]


def make_warc_record(record_id, record_type, *concurrent_ids, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    id_header = f"WARC-Record-ID: <{record_id}>\r\n" if record_id else ""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{id_header}{concurrent_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, either_join):
    min_bytes = 0 if either_join == "broadcast" else 6
    archive_dir = tmp_path / "an archive"
    files_df = write_archives(
        create_test_df(spark, PAGES, SCHEMA),
        str(archive_dir),
        min_revisit_bytes=min_bytes,
        archive_bytes=1,
    )
    assert [row.n_captures for row in files_df.collect()] == [1] * len(PAGES)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(archive_dir)))
    ).collect()

    def get_page_id(capture):
        return next(
            (
                int(value)
                for name, value in capture.metadata[0].fields
                if name == "page-id"
            ),
            None,
        )

    actual = Counter()
    for capture in captures:
        payload = bytes((capture.original or capture).response.payload)
        assert (
            capture.response.stated_digest
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        assert [request.target_uri for request in capture.requests] == [
            capture.response.target_uri
        ]
        assert (capture.response.record_type == "revisit") == bool(capture.original)
        actual[
            get_page_id(capture),
            payload.decode(),
            capture.original and get_page_id(capture.original),
        ] += 1
    original_ids = [
        2,
        None,
        2,
        None if min_bytes else 4,
        None,
        None if min_bytes else 5,
        None,
        None,
    ]
    assert actual == Counter(
        (row[0], row[2] or "", original_id)
        for row, original_id in zip(PAGES, original_ids)
    )
    assert len({capture.capture_id for capture in captures}) == len(PAGES)


def test_writes_one_gzip_member_per_record_and_does_not_overwrite(spark, tmp_path):
    pages = create_test_df(spark, PAGES[:1], SCHEMA)
    write_archives(pages, str(tmp_path))
    [archive_path] = tmp_path.rglob("*.warc.gz")
    remaining = archive_path.read_bytes()
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        record_types.append(
            decompressor.decompress(remaining)
            .split(b"\r\n")[1]
            .removeprefix(b"WARC-Type: ")
        )
        remaining = decompressor.unused_data
    assert record_types == [b"warcinfo", b"request", b"response", b"metadata"]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_joins_concurrent_records_in_both_directions_and_across_files(spark, tmp_path):
    records_a = [
        make_warc_record("r1", "response", "q1"),
        make_warc_record("q2", "request", "r2"),
        make_warc_record("m2", "metadata", "q2"),
    ]
    records_a += [
        make_warc_record("m0", "metadata", "r1", "r2"),
        make_warc_record("lost", "request", "gone"),
        make_warc_record(None, "metadata", "r1"),
    ]
    records_b = [
        make_warc_record("q1", "request"),
        make_warc_record("m1", "metadata", "q1"),
        make_warc_record("r2", "revisit"),
        records_a[1],
    ]
    records_b += [
        make_warc_record("r3", "response"),
        make_warc_record("info", "warcinfo"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures = assemble_captures(
        read_records(spark, str(tmp_path)).selectExpr(
            "*", "1 AS row", "1 AS capture_id"
        )
    )
    id_exprs = (
        f"array_join({column}.record_id, '', '?')"
        for column in ("requests", "metadata")
    )
    assert collect_row_counts(
        captures.selectExpr("capture_id", "response.record_id", *id_exprs)
    ) == Counter(
        [
            ("<r1>", "<r1>", "<q1>", "<m0><m1>"),
            ("<r2>", "<r2>", "<q2>", "<m2>"),
            ("<r3>", "<r3>", "", ""),
            ("<lost>", None, "<lost>", ""),
            (None, None, "", "?"),
        ]
    )


def test_corrupt_file_yields_valid_records_then_error_row(spark, tmp_path):
    valid_record = make_warc_record("r", "resource", block=b"body")
    corrupt_records = [
        valid_record[:-6],
        b"junk",
        valid_record.replace(b"Length: 4", b"Length: -4"),
    ]
    for i, corrupt_record in enumerate(corrupt_records):
        (tmp_path / f"{i}.warc").write_bytes(valid_record + corrupt_record)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    records = read_records(spark, str(tmp_path)).selectExpr(
        "position", "string(payload)", "error IS NULL"
    )
    assert collect_row_counts(records) == {(0, "body", True): 4, (1, None, False): 4}


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_test_df(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    ).isEmpty()
