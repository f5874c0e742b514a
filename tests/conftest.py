import os
from pathlib import Path

import pytest

from basketry import build_session
from basketry.operators import counting, joins, partitioning


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": "2",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def spark_setting(spark):
    """Override Spark session configs for one test and restore them afterward."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, spark_setting):
    """Run a test with the defaults, then with broadcast joins disabled and most keys treated as skewed."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
        monkeypatch.setattr(joins, "TILE_ROWS", 3)
        monkeypatch.setattr(counting, "PAGE_BYTES", 200)
        monkeypatch.setattr(counting, "ENTRIES_PER_SHARD", 150)
        spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param
