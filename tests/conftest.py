import os
from pathlib import Path

import pytest

from rollbook.operators import joins
from rollbook.session import build_session
from tests.support import odd_tables
from tests.support.event_log import EventLog

# Operators that compare all pairs of rows, or send rows to Python one at a time.
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(scope="session")
def event_log(tmp_path_factory):
    return EventLog(tmp_path_factory.mktemp("events"))


@pytest.fixture(autouse=True)
def scalable_plans(request, event_log):
    """Fail a test if any executed plan, including intermediate writes, uses an unscalable operator."""
    yield
    if "spark" in request.fixturenames:
        assert not UNSCALABLE_OPERATORS & {
            operator for plan in event_log.new_plans() for operator in plan
        }


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Mexico_City",
            **event_log.settings,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build(), like=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    tables = dict.fromkeys(odd_tables.build(), [])
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables, like=small_dir)


@pytest.fixture(params=["odd", pytest.param("sample", marks=pytest.mark.slow)])
def data_dir(request) -> str:
    """Run a test on both the edge-case tables and the sample tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def salted_joins(monkeypatch, many_partitions):
    """Treat every lookup table as too large to broadcast and every repeated join key as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
