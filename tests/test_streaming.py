import random
from datetime import date, datetime, timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from basketry.session import create_small_df
from basketry.sources.tables import RATING_LOG_SCHEMA
from basketry.storage.folders import Folder
from basketry.streaming import seen
from basketry.streaming.audiences import BlockIngest, WeeklyChart
from basketry.streaming.baskets import DistinctViews, LiveBaskets
from basketry.streaming.inbox import line_stream, rating_stream
from basketry.streaming.itemsets import TrackedItemsets, WindowItemsets
from basketry.streaming.job import CommittingJob
from basketry.streaming.offers import RuleTriggers
from basketry.streaming.sessions import SessionBaskets
from tests.support import (
    collect_as_dict,
    rows,
    make_itemsets_df,
    snapshot_files,
    collect_stage_metrics,
)

NOON = datetime(2024, 6, 3, 12)


def at(minutes, microseconds=0):
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def view(user, movie, loaded_at=NOON, rated_on=None):
    return (movie, user, None, rated_on, loaded_at)


def make_rule_triggers_factory(spark, *rules):
    return partial(
        RuleTriggers,
        rules=create_small_df(
            spark,
            rules,
            "antecedent ARRAY<BIGINT>, consequent BIGINT, confidence DOUBLE",
        ),
    )


class StreamHarness:
    """Manage an input directory and recreate the job for each run to simulate a process restart."""

    def __init__(self, spark, folder, job_factory):
        self._spark, self._make_job = spark, job_factory
        self._inbox = folder / "inbox"
        self.root = folder / "job"
        self._inbox.mkdir(parents=True)

    @property
    def job(self):
        return self._make_job(
            rating_stream(self._spark, str(self._inbox)), str(self.root)
        )

    def send(self, *log_rows):
        create_small_df(self._spark, log_rows, RATING_LOG_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(str(self._inbox))
        job = self.job
        job.catch_up()
        return job


JOB_FACTORIES = {
    "baskets": lambda spark: LiveBaskets,
    "sessions": lambda spark: SessionBaskets,
    "chart": lambda spark: partial(WeeklyChart, length=2),
    "watched": lambda spark: partial(
        TrackedItemsets, itemsets=make_itemsets_df(spark, [[1], [1, 2], [2, 3, 4]])
    ),
    "window": lambda spark: partial(
        WindowItemsets, length=timedelta(hours=4), min_support=0.3
    ),
    "triggers": lambda spark: make_rule_triggers_factory(
        spark, ([1], 2, 0.9), ([1, 3], 4, 0.8), ([2], 4, 0.85)
    ),
}


@pytest.mark.parametrize("name", JOB_FACTORIES)
def test_processing_is_exactly_once_with_crashes_before_and_after_commit(
    spark, tmp_path, name
):
    rng = random.Random(1)
    log_rows = [
        view(
            rng.randrange(9),
            rng.randrange(1, 6),
            at(minute // 20 * 20),
            date(2024, 5, rng.randint(1, 20)),
        )
        for minute in range(0, 400, 7)
    ]
    expected = rows(
        StreamHarness(spark, tmp_path / "calm", JOB_FACTORIES[name](spark))
        .send(*log_rows)
        .result()
    )
    original_touch = Folder.touch

    def crash_before_commit(*args):
        raise OSError("lost before the commit")

    def crash_after_commit(*args):
        original_touch(*args)
        raise OSError("lost after the commit")

    harness = StreamHarness(spark, tmp_path / "rough", JOB_FACTORIES[name](spark))
    with mock.patch.object(Folder, "touch", crash_before_commit), pytest.raises(
        StreamingQueryException
    ):
        harness.send(*log_rows[:25])
    with mock.patch.object(Folder, "touch", crash_after_commit), pytest.raises(
        StreamingQueryException
    ):
        harness.job.catch_up()
    assert rows(harness.send(*log_rows[24:]).result()) == expected != {}


def test_distinct_views_deduplicates_pairs_when_batch_is_replayed(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DistinctViews)
    harness.send(view(1, 1), view(1, 1), view(None, 1), view(2, None))
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in (harness.root / "_checkpoint/commits").iterdir():
        commit_file.unlink()
    assert rows(
        harness.send(view(1, 1, at(10**7)), view(1, 2, at(-(10**7)))).result()
    ) == {(1, 1): 1, (1, 2): 1}


def test_job_with_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SessionBaskets)
    for batch_id in range(2):
        with harness.job.store.commit(batch_id):
            pass
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        harness.send(view(1, 1))


def test_itemset_completed_across_batches_is_counted_once(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(TrackedItemsets, itemsets=make_itemsets_df(spark, [[1, 2]])),
    )
    assert not rows(harness.send(view(1, 1), view(2, 9)).result())
    assert collect_as_dict(harness.send(view(1, 2)).result(), value="support") == {
        (1, 2): 1 / 2
    }
    assert collect_as_dict(
        harness.send(view(1, 2), view(1, 3), view(3, 1)).result(), value="support"
    ) == {(1, 2): 1 / 3}


def test_late_rows_update_chart_for_earlier_week(spark, tmp_path):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    harness = StreamHarness(spark, tmp_path, partial(WeeklyChart, length=1))
    harness.send(view(1, 5, rated_on=sunday), view(1, 5, rated_on=monday))
    job = harness.send(
        view(1, 6, rated_on=sunday),
        view(2, 6, rated_on=sunday),
        view(3, 7, rated_on=sunday),
        view(4, 7),
    )
    assert set(rows(job.result())) == {
        (date(2024, 1, 1), 1, 6, 2, 2 / 3),
        (monday, 1, 5, 1, 1.0),
    }


def test_window_evicts_expired_rows_and_retains_refreshed_rows(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(WindowItemsets, length=timedelta(hours=1))
    )
    assert collect_as_dict(
        harness.send(view(1, 1), view(1, 2), view(2, 1)).result()
    ) == {(1,): 2, (2,): 1, (1, 2): 1}
    job = harness.send(view(1, 2, at(60)), view(3, 3, at(0, 1)), view(4, 4, at(-5)))
    assert collect_as_dict(job.result()) == {(2,): 1, (3,): 1}
    assert job.views().count() == 2


def test_window_rewrites_only_current_day_and_removes_expired_days(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(WindowItemsets, length=timedelta(days=3))
    )
    minutes_per_day = 24 * 60
    job = harness.job
    with mock.patch.object(StreamHarness, "job", job):
        harness.send(*(view(user, 1) for user in range(50)))
        first_day_files = snapshot_files(job.store.path(0, "views"))
        harness.send(view(1, 2, at(minutes_per_day)))
        harness.send(view(2, 2, at(minutes_per_day + 1)))
        harness.send(view(3, 2, at(minutes_per_day + 2)))
        assert [
            spark.read.parquet(job.store.path(batch_id, "views")).count()
            for batch_id in range(4)
        ] == [50, 1, 1, 2]
        assert snapshot_files(job.store.path(0, "views")) == first_day_files
        harness.send(view(4, 3, at(3 * minutes_per_day)))
        harness.send(view(5, 3, at(3 * minutes_per_day)))
    assert not snapshot_files(job.store.path(0, "views"))
    assert collect_as_dict(job.result()) == {(2,): 3, (3,): 2}


@pytest.mark.parametrize("name", ["chart", "triggers"])
def test_small_batch_processes_and_writes_only_affected_rows(spark, tmp_path, name):
    harness = StreamHarness(spark, tmp_path, JOB_FACTORIES[name](spark))
    monday = date(2024, 1, 1)
    history = [
        view(user, user % 40, at(user), monday + timedelta(weeks=user % 7))
        for user in range(400)
    ]
    harness.send(*history)
    batch_sizes = []
    original_keep = CommittingJob._keep

    def keep_and_count(job, batch_df):
        batch_sizes.append((stored_df := original_keep(job, batch_df)).count())
        return stored_df

    with mock.patch.object(CommittingJob, "_keep", keep_and_count):
        harness.send(view(1_000, 1, at(999), monday))
    assert batch_sizes == [2]
    assert (
        sum(
            spark.read.parquet(str(table_path)).count()
            for table_path in harness.root.glob("commit_00000001/*/[a-z]*")
        )
        <= 3
    )


def test_late_rows_do_not_trigger_duplicate_offers(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, make_rule_triggers_factory(spark, ([1], 2, 0.8), ([3], 2, 0.9))
    )
    harness.send(view(10, 1), view(11, 9, at(5)))
    job = harness.send(
        view(10, 3, at(-5)),
        view(10, 1, at(-9)),
        view(12, 1, at(-1)),
        view(11, 9, at(6)),
    )
    assert rows(job.sent()) == {(10, 2, NOON, 0.8): 1, (12, 2, at(-1), 0.8): 1}


def test_gap_of_exactly_thirty_minutes_continues_session_across_batches(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, SessionBaskets)
    harness.send(view(1, 1), view(2, 1), view(3, 1, at(30)))
    job = harness.send(view(1, 2, at(30)), view(2, 2, at(30, 1)))
    assert set(rows(job.result())) == {
        (1, NOON, at(30), (1, 2)),
        (2, NOON, NOON, (1,)),
        (2, at(30, 1), at(30, 1), (2,)),
        (3, at(30), at(30), (1,)),
    }


def test_offer_stays_pending_until_event_time_advances(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, make_rule_triggers_factory(spark, ([1], 2, 0.8), ([3], 2, 0.9))
    )
    assert not rows(
        harness.send(view(10, 1), view(11, 1), view(12, 1), view(13, 1)).sent()
    )
    job = harness.send(view(10, 2), view(11, 3), view(12, 2, at(1)))
    assert (
        rows(job.sent())
        == rows(job.result())
        == {
            (11, 2, NOON, 0.9): 1,
            (12, 2, NOON, 0.8): 1,
            (13, 2, NOON, 0.8): 1,
        }
    )


def test_batch_is_not_rescanned_for_max_timestamp_or_pending_offers(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, make_rule_triggers_factory(spark, ([1], 2, 0.8))
    )
    harness.send(view(10, 1))
    batch_rows = [view(11, 1, at(minute)) for minute in range(1, 2_001)]
    stages = collect_stage_metrics(spark, lambda: harness.send(*batch_rows))
    # The input is scanned once for state and once for timestamps; the stored batch is scanned once.
    assert (
        len(batch_rows)
        <= sum(stage.inputRecords() for stage in stages)
        < 4 * len(batch_rows)
    )
    assert rows(harness.job.sent()) == {(10, 2, NOON, 0.8): 1, (11, 2, at(1), 0.8): 1}


def test_offers_survive_nulls_duplicates_and_empty_batches(
    spark, tmp_path, either_join
):
    harness = StreamHarness(
        spark, tmp_path, make_rule_triggers_factory(spark, ([1], 2, 0.8), ([3], 2, 0.9))
    )
    harness.send(view(10, 1), view(10, 1), view(11, 1), view(12, 1), view(13, 1, None))
    job = harness.send(view(None, 1, at(1)), view(10, None, at(1)))
    assert not rows(job.sent()) and rows(job.result(), "basket_id") == {
        (10,): 1,
        (11,): 1,
        (12,): 1,
    }
    job = harness.send(
        view(10, 2, None),
        view(10, 3, at(0, 1)),
        view(11, 2, at(-1)),
        view(12, 3, at(-1)),
    )
    assert (
        rows(job.sent())
        == rows(job.result())
        == {(10, 2, NOON, 0.8): 1, (12, 2, at(-1), 0.9): 1}
    )
    # The SparkSession must stay serializable because MLlib models ship it with their tasks.
    spark._jvm.org.apache.spark.util.Utils.serialize(spark._jsparkSession)


def test_block_ingest_is_exactly_once_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def restart_job():
        job = BlockIngest(line_stream(spark, str(input_dir)), str(tmp_path / "job"))
        job.catch_up()
        return job

    # The malformed line is synthetic test data.
    (input_dir / "a.txt").write_text("1:\n10\n10\nnobody\n\n2:\n11\n")
    restart_job()
    for commit_file in (tmp_path / "job/_checkpoint/commits").iterdir():
        commit_file.unlink()
    (input_dir / "b.txt").write_text("1:\n10\n12\n")
    job = BlockIngest(line_stream(spark, str(input_dir)), str(tmp_path / "job"))
    for query in job.start_both(availableNow=True):
        query.awaitTermination()
    job = restart_job()
    assert set(rows(job.result())) == {(1, 4, 2, 2 / 3), (2, 1, 1, 1 / 3)}
    assert job.ratings().count() == 5
    assert rows(job.faults(), "line_no", "line_text") == {(4, "nobody"): 1}


def run_batch_with_state_metrics(spark, folder, job_factory, log_rows):
    """Run one micro-batch and return its result and the progress metrics of each stateful operator."""
    job = StreamHarness(spark, folder, job_factory).job
    create_small_df(spark, log_rows, RATING_LOG_SCHEMA).write.mode("append").parquet(
        str(folder / "inbox")
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    return job.result(), query.recentProgress[0].stateOperators


def test_chart_stores_views_in_bucketed_rocksdb_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "STATE_BUCKETS", 8)
    monday = date(2024, 1, 1)
    log_rows = [view(2**62 + user, user % 3, rated_on=monday) for user in range(301)]
    chart_df, state_operators = run_batch_with_state_metrics(
        spark, tmp_path, partial(WeeklyChart, length=1), log_rows
    )
    assert rows(chart_df) == {(monday, 1, 0, 101, 101 / 301): 1}
    assert sum(op.numRowsUpdated for op in state_operators) == 8 + 4
    assert all("rocksdbSstFileSize" in op.customMetrics for op in state_operators)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_offers_preserve_microsecond_precision_and_use_bucketed_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen, "STATE_BUCKETS", 8)
    timestamps = [datetime(9000, 1, 1, microsecond=user) for user in range(200)]
    log_rows = [view(user, 1, ts) for user, ts in enumerate(timestamps)]
    offers_df, state_operators = run_batch_with_state_metrics(
        spark, tmp_path, make_rule_triggers_factory(spark, ([1], 2, 0.8)), log_rows
    )
    assert rows(offers_df) == {
        (user, 2, ts, 0.8): 1 for user, ts in enumerate(timestamps)
    }
    assert [op.numRowsUpdated for op in state_operators] == [8]


def test_distinct_views_stores_state_per_bucket_not_per_pair(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen, "STATE_BUCKETS", 2)
    expected = {(2**62 + user, -movie): 1 for user in range(100) for movie in range(7)}
    views_df, state_operators = run_batch_with_state_metrics(
        spark, tmp_path, DistinctViews, [view(*pair) for pair in expected] * 2
    )
    assert rows(views_df) == expected
    assert [op.numRowsUpdated for op in state_operators] == [2]


def test_tracked_itemsets_use_one_stateful_operator_with_bucketed_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen, "STATE_BUCKETS", 8)
    log_rows = [
        view(user, movie)
        for user in range(200)
        for movie in ([1, 2, 7] if user % 4 else [7])
    ]
    counts_df, state_operators = run_batch_with_state_metrics(
        spark,
        tmp_path,
        partial(TrackedItemsets, itemsets=make_itemsets_df(spark, [[1, 2]])),
        log_rows,
    )
    assert collect_as_dict(counts_df, value="support") == {(1, 2): 3 / 4}
    assert [op.numRowsUpdated for op in state_operators] == [8]
