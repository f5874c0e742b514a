"""Check that built-in stateful jobs resume after an interruption when rerun with the same root directory."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from basketry import RunStopped
from basketry.plans.maintenance import StoredItemsets
from basketry.streaming.job import StreamJob
from tests.odd_tables import write_edge_case_tables
from tests.support import rows, run_sql, snapshot_files
from tests.test_queries import QUERIES, SQL_STATEMENTS

STATEFUL_QUERIES = [
    name for name in QUERIES if name.startswith("stream_") or name == "refresh_itemsets"
]


def interrupt_second_load(method, get_root):
    call_counts = Counter()

    def wrapper(job, *args):
        call_counts[get_root(job)] += 1
        if call_counts[get_root(job)] == 2 and not get_root(job).endswith("audiences"):
            raise RunStopped("stopped before the second load")
        return method(job, *args)

    return wrapper


@pytest.fixture(scope="module")
def restarts(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    state_dir = tmp_path_factory.mktemp("roots")
    write_edge_case_tables(data_dir)

    def run_with_restart(name):
        args = spark, str(data_dir), str(state_dir / name)
        with suppress(RunStopped):
            QUERIES[name](*args)
            pytest.fail("the job was not stopped")
        resumed_rows = rows(QUERIES[name](*args))
        snapshot = snapshot_files(state_dir / name)
        return (
            data_dir,
            resumed_rows,
            rows(QUERIES[name](*args)),
            snapshot_files(state_dir / name) == snapshot,
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "restarts" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(
            StreamJob,
            "catch_up",
            interrupt_second_load(StreamJob.catch_up, lambda job: job.root),
        )
        patch.setattr(
            StoredItemsets,
            "refresh",
            interrupt_second_load(StoredItemsets.refresh, lambda job: ""),
        )
        yield {name: pool.submit(run_with_restart, name) for name in selected_names}


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_restart_completes_job_and_rerun_is_idempotent(restarts, name):
    data_dir, resumed_rows, rerun_rows, is_unchanged = restarts[name].result()
    assert (
        resumed_rows
        == rerun_rows
        == Counter(run_sql(data_dir, SQL_STATEMENTS[name])[1])
    )
    assert is_unchanged
