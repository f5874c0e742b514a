"""Parquet tables updated through numbered, atomic commits.

A commit (a mining level, a load, a micro-batch) writes its tables directly to a new directory
``commit_NNNNNNNN/attempt-<id>``, followed by a ``_FINISHED`` marker file. Readers ignore directories without the
marker, so they only see completed commits, even on storage without atomic directory renames. A restarted job resumes
from the latest commit. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import create_small_df
from basketry.sinks.tables import write_table
from basketry.storage.folders import Folder

_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class Commit:
    """An in-progress commit."""

    number: int
    path: str
    tables: set[str] = field(default_factory=set)
    replaced: set[str] = field(default_factory=set)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table as part of this commit and return the written data."""
        self.tables.add(table)
        return write_table(df, f"{self.path}/{table}")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a full snapshot of a table, superseding the data from earlier commits."""
        self.replaced.add(table)
        return self.write(table, df)


class CommitLog:
    """The completed commits under one root directory. Commit numbers must be consecutive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._last_seen: int | None = None
        self._folders: dict[int, str] = {}
        # Per table, the commits in which this instance wrote it: since its latest snapshot, and before that snapshot.
        self._current: dict[str, list[int]] = {}
        self._previous: dict[str, list[int]] = {}

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        self._look_for("commit_*")
        return sorted(self._folders)

    def latest(self) -> int | None:
        """Return the latest completed commit number. It is cached to avoid relisting a long streaming history."""
        latest = (
            max(self.numbers(), default=None)
            if self._last_seen is None
            else self._last_seen
        )
        while latest is not None and self.holds(latest + 1):
            latest += 1
        self._last_seen = latest
        return latest

    def next_number(self) -> int:
        """Return the next commit number, starting from 0."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def holds(self, number: int) -> bool:
        """Return whether the given commit has completed."""
        if number not in self._folders:
            self._look_for(_commit_folder_name(number))
        return number in self._folders

    def holds_label(self, label: str) -> bool:
        """Return whether a commit with the given label has completed."""
        attempt_dirs = (
            marker.rpartition("/")[0]
            for marker in self._root.glob(f"commit_*/*/{_label_marker_name(label)}")
        )
        return any(
            self._root.holds(f"{attempt_dir}/{_FINISHED}")
            for attempt_dir in attempt_dirs
        )

    @contextmanager
    def commit(self, number: int, label: str | None = None) -> Iterator[Commit]:
        """Open a commit, which becomes visible only if the ``with`` block exits without an error."""
        if self.holds(number):
            raise FileExistsError(f"{self._root.path} already holds step {number}")
        with self._root.attempt(
            f"{_commit_folder_name(number)}/attempt"
        ) as attempt_dir:
            commit = Commit(number, self._root / attempt_dir)
            yield commit
            if label is not None:
                self._root.touch(f"{attempt_dir}/{_label_marker_name(label)}")
        self._root.touch(f"{attempt_dir}/{_FINISHED}")
        self._folders[number] = attempt_dir
        self._drop_superseded(commit)

    def path(self, number: int, table: str) -> str:
        """Return the path of a table in a completed commit."""
        if not self.holds(number):
            raise FileNotFoundError(
                f"{self._root.path} holds no finished step {number}"
            )
        return self._root / f"{self._folders[number]}/{table}"

    def pattern(self, table: str) -> str:
        """Return a glob for a table across all past and future commit attempts. A retried commit may match twice."""
        return self._root / f"commit_*/*/{table}"

    def read(
        self, table: str, schema: str, numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the rows written to a table by the given commits (all commits by default)."""
        paths = [
            self.path(number, table)
            for number in (self.numbers() if numbers is None else numbers)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a table that every commit replaces. It is empty before the first commit."""
        latest = self.latest()
        return self.read(table, schema, [] if latest is None else [latest])

    def forget(self, number: int, table: str) -> None:
        """Delete a table from a commit if this run wrote it. Data from earlier runs is retained."""
        if self._root.made(self._folders.get(number, "")):
            self._root.withdraw(self._folders[number], table)

    def _look_for(self, pattern: str) -> None:
        for marker in self._root.glob(f"{pattern}/*/{_FINISHED}"):
            attempt_dir = marker.rpartition("/")[0]
            self._folders[
                int(attempt_dir.removeprefix("commit_").partition("/")[0])
            ] = attempt_dir

    def _drop_superseded(self, commit: Commit) -> None:
        """Delete this run's table versions that it has replaced twice. One old version is retained for readers."""
        for table in commit.replaced:
            for number in self._previous.get(table, []):
                self.forget(number, table)
            self._previous[table] = self._current.pop(table, [])
        for table in commit.tables:
            self._current.setdefault(table, []).append(commit.number)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose commits store only deltas, which ``merge`` combines at read time.

    The cost of a commit therefore scales with its changes rather than the table size. Every ``compact_every``-th
    commit compacts the table into a full snapshot, which bounds the number of directories a reader opens. Commit
    numbers must be consecutive from 0, ``compact_every`` must not change over the table's lifetime, and
    ``merge`` must accept its own output as input. Without ``merge``, the table is append-only.
    """

    folder: CommitLog
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 16

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a completed commit (the latest by default)."""
        return self._merged(self._changes(as_of))

    def preview(self, changes_df: DataFrame) -> DataFrame:
        """Return the table with ``changes_df`` applied, without committing it."""
        return self._merged(self._changes(None).unionByName(changes_df))

    def upsert(self, commit: Commit, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` into the table as part of a commit."""
        if commit.number > 0 and commit.number % self.compact_every == 0:
            commit.replace(self.name, self.preview(changes_df))
        else:
            commit.write(self.name, changes_df)

    def _changes(self, as_of: int | None) -> DataFrame:
        version = self.folder.next_number() - 1 if as_of is None else as_of
        return self.folder.read(
            self.name,
            self.schema,
            range(max(0, version - version % self.compact_every), version + 1),
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return self.merge(changes_df) if self.merge else changes_df


def make_sum_merge(column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function for counter tables that sums ``column``, grouping by all other columns."""
    return lambda df: df.groupBy(*df.drop(column).columns).agg(
        F.sum(column).alias(column)
    )


def _label_marker_name(label: str) -> str:
    return f"_label-{quote(label, safe='')}"


def _commit_folder_name(number: int) -> str:
    return f"commit_{number:08d}"
