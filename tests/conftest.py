import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from tastesync.session import build_session, overridden
from tests.support.tables import awkward_tables, edge_case_tables, write_tables

# Pickle by value so fake models and store clients defined in tests work on the Python workers.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        "-Xmn512m",
        f"-Dderby.system.home={tmp_dir}",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # AQE would coalesce small tables into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(overridden(spark, overrides))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables(seed=1))


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over realistic tables and edge-case tables with many ties and nulls."""
    return request.getfixturevalue(request.param)
