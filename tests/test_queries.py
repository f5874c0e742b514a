"""Check every built-in query against its reference SQL on sample data, edge-case rows and empty tables."""

import importlib
import inspect
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketry.queries.catalog import all_queries
from basketry.storage.scratch import checkpoint, stash
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import get_physical_plan, rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {"sample": data_root / "sf0.001", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def stored_plans(spark):
    """Capture, per thread, the physical plan of each batch DataFrame that is written or checkpointed."""
    df_class = type(spark.range(0))
    thread_state = threading.local()

    def capture_plan(method):
        def wrapper(df):
            vars(thread_state).setdefault("plans", []).append(get_physical_plan(df))
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
        yield thread_state


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, stored_plans):
    """Run the selected cases concurrently, since query planning dominates runtime on such small inputs."""

    def run_query(name, data):
        stored_plans.plans = []
        result_df = QUERIES[name](spark, str(folders[data]))
        return (
            result_df.columns,
            rows(result_df),
            "\n".join([*stored_plans.plans, get_physical_plan(result_df)]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_has_scalable_plan_and_matches_reference_sql(
    outcomes, folders, name, data
):
    columns, actual, plan = outcomes[name, data].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if SQL_STATEMENTS[name]:
        expected_columns, expected = run_sql(folders[data], SQL_STATEMENTS[name])
        assert columns == expected_columns
        assert actual == Counter(expected)
    elif data != "odd":
        assert bool(actual) == (data == "sample")


def test_plans_are_captured_before_materialization(spark, stored_plans):
    stored_plans.plans = []
    stash(checkpoint(spark.range(3).distinct()).orderBy("id"))
    assert "HashAggregate" in stored_plans.plans[0] and "Sort" in stored_plans.plans[1]


def test_every_query_has_docstring_and_requires_only_spark_and_data_dir():
    for query in QUERIES.values():
        assert inspect.getdoc(query)
        inspect.signature(query).bind("spark", "data_dir")
