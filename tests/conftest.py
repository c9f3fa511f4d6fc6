import os
from pathlib import Path

import pytest

from tests.odd_network import write_edge_case_network
from waymark.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # The default manager spawns a process for every checkpoint file on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def small_export():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_export():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_edge_case_network(tmp_path_factory.mktemp("odd-network"), seed=7)


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
