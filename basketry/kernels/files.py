"""Task-side I/O for explicitly named files on shared storage, since Spark's writers generate their own file names."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    scheme, authority, path = re.fullmatch(r"(?s)(\w+)://([^/]*)(.*)", uri).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def write_if_absent(uri: str, content: Iterable[bytes]) -> None:
    """Write a file atomically, unless a previous attempt has already written it."""
    filesystem, path = resolve_filesystem(uri)
    if filesystem.get_file_info(path).is_file:
        return
    temp_path = f"{posixpath.dirname(path)}/.attempt-{uuid.uuid4().hex}"
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in content:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def read_file_buffer(uri: str) -> pa.Buffer:
    """Read a file into a buffer. Files on mounted storage are memory-mapped; remote files are downloaded."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()
