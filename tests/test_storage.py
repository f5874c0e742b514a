from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from basketry.session import create_small_df
from basketry.storage.commits import CommitLog, MergeOnReadTable
from basketry.storage.folders import Folder
from basketry.storage.scratch import (
    checkpoint_folder,
    checkpoint_with_aggregates,
    scratch_scope,
    stash,
)
from tests.support import collect_as_dict, snapshot_files


def make_mock_session(master, checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stash(spark.range(3)).inputFiles()
    )


def test_cluster_uses_shared_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(make_mock_session(master, None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = stash(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(stash(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize("n_rows", [0, 100])
def test_checkpoint_aggregates_count_each_row_once(spark, n_rows):
    ids_df = (
        spark.range(n_rows)
        .repartition(3)
        .distinct()
        .selectExpr("id + shiftleft(1L, 60) AS id")
    )
    _, count, max_id = checkpoint_with_aggregates(ids_df, F.count("*"), F.max("id"))
    assert (count, max_id) == (n_rows, 2**60 + 99 if n_rows else None)


def test_failed_commit_leaves_no_files(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), commit_log.commit(0) as commit:
        commit.write("numbers", spark.range(3))
        raise ZeroDivisionError
    assert commit_log.latest() is None and not snapshot_files(tmp_path)


def test_incomplete_commit_is_ignored_and_does_not_block_retry(spark, tmp_path):
    with CommitLog(spark, tmp_path).commit(0, "may") as commit:
        commit.write("numbers", spark.range(3))
    # Simulate a crash just before the final write, the _FINISHED marker.
    Path(commit.path, "_FINISHED").unlink()
    commit_log = CommitLog(spark, tmp_path)
    assert (
        commit_log.latest() is None
        and not commit_log.holds(0)
        and not commit_log.holds_label("may")
    )
    with mock.patch.object(
        Folder, "publish", side_effect=AssertionError
    ), commit_log.commit(0, "may") as commit:
        commit.write("numbers", spark.range(9))
    assert commit_log.read(
        "numbers", "id BIGINT"
    ).count() == 9 and commit_log.holds_label("may")


def test_duplicate_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    with commit_log.commit(0) as commit:
        commit.write("numbers", spark.range(3))
    with pytest.raises(FileExistsError), commit_log.commit(0) as commit:
        commit.write("numbers", spark.range(9))
    assert commit_log.read("numbers", "id BIGINT").count() == 3


def test_cleanup_deletes_only_old_versions_written_by_current_run(spark, tmp_path):
    for commit_ids in ([0], [1, 2, 3, 4]):
        commit_log = CommitLog(spark, tmp_path)
        for commit_id in commit_ids:
            with commit_log.commit(commit_id) as commit:
                commit.replace("state", spark.range(commit_id))
                commit.write("feed", spark.range(1))
    assert [
        commit_id
        for commit_id in range(5)
        if Path(commit_log.path(commit_id, "state")).exists()
    ] == [0, 3, 4]
    assert (
        commit_log.read_latest("state", "id BIGINT").count(),
        commit_log.read("feed", "id BIGINT").count(),
    ) == (4, 5)
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).withdraw("commit_00000000", "state")


def test_compaction_preserves_data_and_limits_files_read(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    schema = "key INT, n BIGINT"
    table = MergeOnReadTable(
        commit_log,
        "sums",
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_every=3,
    )
    for commit_id in range(8):
        with commit_log.commit(commit_id) as commit:
            table.upsert(commit, create_small_df(spark, [(commit_id % 2, 1)], schema))
    assert collect_as_dict(table.read(), "key", "n") == {0: 4, 1: 4}
    assert collect_as_dict(table.read(as_of=4), "key", "n") == {0: 3, 1: 2}
    assert {Path(path).parents[2].name for path in table.read().inputFiles()} == {
        "commit_00000006",
        "commit_00000007",
    }
