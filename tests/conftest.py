import os
from pathlib import Path

import pytest

from starcast.session import build_session
from tests import odd_tables

# Tests run many tiny jobs, so fast JIT warm-up matters more than peak throughput.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:ParallelGCThreads=2",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "128k",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("starcast-tests", "local[2]", **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def learnable_dir():
    """Return the path to a dataset large enough for a model to outperform the mean baseline."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return odd_tables.extend(
        tiny_dir, tmp_path_factory.mktemp("odd"), odd_tables.edge_case_rows()
    )


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir, tmp_path_factory):
    return odd_tables.extend(
        tiny_dir,
        tmp_path_factory.mktemp("skewed"),
        odd_tables.skewed_user_rows(tiny_dir),
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))
