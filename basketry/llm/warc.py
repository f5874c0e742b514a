"""Write pages to WARC archives, read archives, and assemble their records into captures.

A crawler writes several records per fetch: a request, a response or a revisit, and metadata. They reference each
other through ``WARC-Concurrent-To``, in either direction, and may be in different files. Joining on those
identifiers gives one nested row per capture, regardless of record order.

Tasks stream the files through PyArrow, so a folder must be mounted on every node or be on HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.kernels.files import resolve_filesystem
from basketry.llm.kernels.arrays import iter_slices
from basketry.llm.kernels.records import parse_records, serialize_record
from basketry.llm.rows import (
    deduplicate_groups,
    row_key,
    store,
    store_with_size,
    wrapped,
)
from basketry.operators.joins import lookup_join, salted_join
from basketry.storage.folders import Folder

RECORD_SCHEMA = """archive STRING, position BIGINT, record_id STRING, record_type STRING, target_uri STRING,
    date STRING, concurrent_to ARRAY<STRING>, refers_to STRING, stated_digest STRING, content_type STRING,
    http_head STRING, payload BINARY, error STRING"""

_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 of a binary column in uppercase Base32, the encoding used in WARC digest headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base32_digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC files in an empty folder and return ``archive, n_captures`` per file.

    A capture consists of a request, a response and a metadata record with a ``page-id`` field. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: one row with the highest id becomes the response, and all others,
    including its exact duplicates, become revisits without a payload. A null id sorts lowest, null html is an empty
    payload, and a null URL is ``about:blank``. Files roll over after ``archive_bytes``, and only those written by
    successful tasks are committed.
    """
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.require_empty()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        row_key("page_id", "url", "html"), "page_id", "url", payload.alias("payload")
    )
    pages = pages.withColumns(
        {"digest": payload_digest("payload"), "n_bytes": F.length("payload")}
    )
    pages = pages.withColumns(
        {
            "url": F.make_valid_utf8("url"),
            "shareable": F.col("n_bytes") >= min_revisit_bytes,
        }
    )

    dedup_candidates = store(pages.drop("payload")).where("shareable")
    original = F.max(F.struct("page_id", "key", "url"))
    digest_groups = dedup_candidates.groupBy("digest").agg(
        original["key"].alias("original_key"),
        original["url"].alias("original_url"),
        F.count("*").alias("count"),
    )
    duplicates = lookup_join(
        dedup_candidates,
        store_with_size(digest_groups.where("count > 1").drop("count")),
        "digest",
    )
    duplicates = duplicates.withColumn("chosen", F.expr("key = original_key"))
    responses = deduplicate_groups(pages, F.col("key"), duplicates)
    revisits = duplicates.exceptAll(duplicates.where("chosen").distinct()).drop(
        "original_key", "chosen"
    )

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with output_folder.staging() as staging_dir:
        staging_uri = f"{output_folder.address()}/{staging_dir}"
        write_partition = partial(
            _write_files,
            folder=staging_uri,
            archive_bytes=archive_bytes,
            crawl=uuid.uuid4(),
            date=timestamp,
        )
        schema = "archive STRING, n_captures BIGINT"
        staged_files = store(
            responses.unionByName(revisits, allowMissingColumns=True).mapInArrow(
                write_partition, schema
            )
        )
        committed_files = store(
            staged_files.mapInArrow(
                partial(_commit_staged_files, folder=output_folder.address()), schema
            )
        )
    output_folder.touch("_SUCCESS")
    return committed_files


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a path into ``RECORD_SCHEMA`` plus a ``fields`` column.

    ``payload`` is the raw body for HTTP messages and the whole block otherwise. ``fields`` holds the
    ``name, value`` pairs of a WARC fields block. A corrupt file yields its records up to the point of corruption,
    followed by one row with only an ``error``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, file_path = resolve_filesystem(archive)
            rows, n_bytes = [], 0
            with filesystem.open_input_stream(file_path, compression=None) as file:
                for position, record in enumerate(parse_records(file)):
                    rows.append(record | {"archive": archive, "position": position})
                    n_bytes += len(record.get("payload", b"")) + 1_000
                    if n_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    records = reader.load(path).select("path").mapInArrow(read_partition, RECORD_SCHEMA)
    return records.withColumn(
        "fields",
        F.when(
            F.col("content_type") == _WARC_FIELDS_CONTENT_TYPE,
            _parse_fields(F.col("payload")),
        ),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into ``capture_id, response, requests, metadata``, with one row per response or revisit.

    Each record is a struct of all columns of ``records``, which must include ``record_id, record_type, concurrent_to``.
    Drop ``payload`` first if it is not needed; otherwise it is shuffled once. The arrays are sorted by record id.

    A request or metadata record is assigned to the response it references or is referenced by, falling back to the
    capture of another record it references. If several match, the lowest id wins. Unmatched records and records
    without an id each form their own capture with a null ``response``. Requests and metadata are deduplicated, but a
    duplicate response produces a duplicate row. Other record types are dropped. A capture must fit in a single row.
    """
    records = store(
        wrapped(records, *map(F.col, ("record_id", "record_type", "concurrent_to")))
    )
    linked_ids = F.explode(
        F.array_prepend(F.coalesce("concurrent_to", F.array()), F.col("record_id"))
    ).alias("name")
    responses = records.where("record_type IN ('response', 'revisit')")
    auxiliary = records.where("record_type IN ('request', 'metadata')")
    auxiliary_with_id = auxiliary.where("record_id IS NOT NULL")

    def assign_capture_ids(
        unmatched: DataFrame, capture_lookup: DataFrame
    ) -> DataFrame:
        capture_lookup = capture_lookup.groupBy("name").agg(
            F.min("capture_id").alias("capture_id")
        )
        joined = salted_join(
            unmatched.select("record_id", "concurrent_to", linked_ids),
            capture_lookup,
            ["name"],
            "left",
        )
        min_aggs = (
            F.min(column).alias(column) for column in ("capture_id", "concurrent_to")
        )
        return store(joined.groupBy("record_id").agg(*min_aggs))

    direct_links = assign_capture_ids(
        auxiliary_with_id,
        responses.select(F.col("record_id").alias("capture_id"), linked_ids),
    )
    assignments = direct_links.where("capture_id IS NOT NULL")
    unmatched = direct_links.where("capture_id IS NULL")
    if not unmatched.isEmpty():
        assignments = assignments.unionByName(
            assign_capture_ids(
                unmatched, assignments.selectExpr("record_id AS name", "capture_id")
            )
        )
    capture_records = auxiliary_with_id.dropDuplicates(["record_id"]).join(
        assignments.drop("concurrent_to"), "record_id"
    )

    def row_if_type(record_type: str) -> Column:
        return F.when(F.col("record_type") == record_type, F.col("row"))

    def compare_by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).otherwise(1)

    column_to_type = {"requests": "request", "metadata": "metadata"}
    nested = capture_records.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        *(
            F.array_sort(F.collect_list(row_if_type(record_type)), compare_by_id).alias(
                column
            )
            for column, record_type in column_to_type.items()
        )
    )
    captures = responses.selectExpr("record_id AS capture_id", "row AS response").join(
        nested, "capture_id", "full"
    )
    captures_without_id = auxiliary.where("record_id IS NULL").select(
        *(
            F.array_compact(F.array(row_if_type(record_type))).alias(column)
            for column, record_type in column_to_type.items()
        )
    )
    captures = captures.unionByName(captures_without_id, allowMissingColumns=True)
    return captures.withColumns(
        {column: F.coalesce(column, F.array()) for column in column_to_type}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture a revisit refers to. It is null for non-revisits and unresolved references."""
    captures = store(captures)
    is_revisit = F.expr("response.record_type <=> 'revisit'")
    originals = wrapped(
        captures.where("response.record_type = 'response'"),
        F.col("capture_id").alias("refers_to"),
    )
    revisits = captures.where(is_revisit).withColumn(
        "refers_to", F.col("response.refers_to")
    )
    referenced = lookup_join(
        originals,
        store_with_size(revisits.select("refers_to").distinct()),
        "refers_to",
        "left_semi",
    )
    resolved = salted_join(
        revisits, referenced.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    resolved = resolved.select(*captures.columns, F.col("row").alias("original"))
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def _parse_fields(block: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        return F.struct(
            name.alias("name"),
            F.trim(F.substr(line, F.length(name) + 2)).alias("value"),
        )

    return F.transform(
        F.regexp_extract_all(block.cast("string"), F.lit(r"(?m)^[^:\r\n]+:.*"), 0),
        parse_field,
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    archive_bytes: int,
    crawl: uuid.UUID,
    date: str,
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    captures = (_serialize_capture(page, crawl, date) for page in pages)
    capture = next(captures, None)
    while capture:
        archive = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        n_captures = 0
        filesystem, path = resolve_filesystem(archive)
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            warcinfo_headers = _build_headers(
                "warcinfo", uuid.uuid4(), date, _WARC_FIELDS_CONTENT_TYPE
            )
            n_bytes = file.write(
                serialize_record(
                    warcinfo_headers,
                    b"software: basketry\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            while capture and (n_bytes < archive_bytes or not n_captures):
                n_bytes, n_captures = n_bytes + file.write(capture), n_captures + 1
                capture = next(captures, None)
        yield pa.record_batch({"archive": [archive], "n_captures": [n_captures]})


def _serialize_capture(page: dict[str, Any], crawl: uuid.UUID, date: str) -> bytes:
    """Serialize a page's three WARC records. A response that revisits may refer to derives its id from its digest."""
    uri = _target_uri(page["url"])
    digest_id = uuid.uuid5(crawl, page["digest"])
    is_revisit = page["payload"] is None
    record_id = digest_id if page["shareable"] and not is_revisit else uuid.uuid4()
    response_headers = _build_headers(
        "revisit" if is_revisit else "response",
        record_id,
        date,
        "application/http; msgtype=response",
    )
    response_headers |= {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if is_revisit:
        response_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{digest_id.urn}>",
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    link_headers = {
        "WARC-Target-URI": uri,
        "WARC-Concurrent-To": response_headers["WARC-Record-ID"],
    }
    host, path = re.match(r"(?:.*?://([^/?#]*)/?([^#]*))?", uri).groups("")
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    request_headers = (
        _build_headers(
            "request", uuid.uuid4(), date, "application/http; msgtype=request"
        )
        | link_headers
    )
    metadata_headers = (
        _build_headers("metadata", uuid.uuid4(), date, _WARC_FIELDS_CONTENT_TYPE)
        | link_headers
    )
    return (
        serialize_record(
            request_headers, f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        )
        + serialize_record(
            response_headers, http_head.encode() + (page["payload"] or b"")
        )
        + serialize_record(
            metadata_headers,
            (
                b""
                if page["page_id"] is None
                else f"page-id: {page['page_id']}\r\n".encode()
            ),
        )
    )


def _build_headers(
    record_type: str, record_id: uuid.UUID, date: str, content_type: str
) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "Content-Type": content_type,
    }


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _commit_staged_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Move staged files into the output folder. Files already there are skipped, so retries are idempotent."""
    for staged_file in (row for batch in batches for row in batch.to_pylist()):
        archive = f"{folder}/{posixpath.basename(staged_file['archive'])}"
        filesystem, path = resolve_filesystem(archive)
        if filesystem.get_file_info(path).type == FileType.NotFound:
            filesystem.move(resolve_filesystem(staged_file["archive"])[1], path)
        yield pa.record_batch(
            {"archive": [archive], "n_captures": [staged_file["n_captures"]]}
        )
