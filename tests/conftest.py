from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings

from tablewright.session import build_session, scoped_settings
from tablewright.tables.warehouse import Warehouse
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.support import write_dataset

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "tests",
        # Allow two attempts per task so that tests can inject a task failure.
        master="local[*,2]",
        settings={
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "2g",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # An unusual UTC offset with daylight saving time exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.for_job(spark, "test")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable automatic broadcasts and lower the salting threshold so small inputs use the large-input code paths."""
    monkeypatch.setattr("tablewright.operators.joins.ROWS_PER_SALT", 3)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def as_large_loads(monkeypatch):
    monkeypatch.setattr("tablewright.tables.table.SMALL_INPUT_BYTES", -1)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(scope="session")
def generated_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward tables")
    for dataset, rows in EDGE_CASE_ROWS.items():
        write_dataset(output_dir, dataset, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for dataset in EDGE_CASE_ROWS:
        write_dataset(output_dir, dataset, [])
    return str(output_dir)


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
