"""Directory operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path may have any URI scheme the cluster is configured for.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Where a job quarantines rejected input. The leading underscore makes Spark skip it when reading the results.
REJECTED_ROWS_PATH = "_rejected/rows"


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a folder needs a path below the root of its file system")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def address(self) -> str:
        """Return the fully qualified URI, with scheme and authority, which resolves identically on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def uri_path(self) -> str:
        """Return the absolute path within the file system, percent-encoded as in the URIs of its files."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().getRawPath()
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or directory with the given name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, which must contain a wildcard."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._hadoop_path(self / pattern))
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in sorted order, skipping those that Spark treats as hidden (``_`` or ``.`` prefix)."""
        if not self.holds(subdir):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self / subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def require_empty(self) -> None:
        """Raise ``FileExistsError`` if the directory already contains output, so that a job fails fast."""
        if self.names() or self.holds(REJECTED_ROWS_PATH):
            raise FileExistsError(f"{self.path} is not empty")

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._hadoop_path(self / name))

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name. An existing target is never overwritten."""
        target = self._hadoop_path(self / name)
        if self._files.exists(target):
            raise FileExistsError(f"{self / name} already exists")
        if posixpath.dirname(name):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self / staged_name), target):
            raise OSError(f"could not move {self / staged_name} to {self / name}")

    def made(self, name: str) -> bool:
        """Return whether this instance created the given subdirectory through `attempt`."""
        return name in self._made

    def withdraw(self, name: str, subpath: str) -> None:
        """Delete ``subpath`` in a subdirectory created by this instance. Raise ``PermissionError`` for any other."""
        if not self.made(name):
            raise PermissionError(f"{self / name} was not made by this run")
        self._files.delete(self._hadoop_path(self / f"{name}/{subpath}"), True)

    @contextmanager
    def attempt(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and yield its name. It is deleted if the ``with`` block raises."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(self / name))
        self._made.add(name)
        try:
            yield name
        except BaseException:
            self.withdraw(name, "")
            raise

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory and yield its name. Unpublished contents are deleted on exit."""
        with self.attempt("_staging") as name:
            yield name
        self.withdraw(name, "")
