import os
from pathlib import Path

import pytest

from spendprint.session import BROADCAST_BYTES, GROUP_ROWS, build_session
from tests.tables import write_tables

# On tables this small, the optimising JIT compiler and large buffers only add overhead.
SMALL_TABLE_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            **SMALL_TABLE_SETTINGS,
        },
    )


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that exercises large-table code paths on small test data.

    Lookup joins are salted instead of broadcast, the skew threshold is low, and shuffle partitions
    are not coalesced. The session time zone has daylight saving transitions.
    """
    session = spark.newSession()
    session.conf.set(GROUP_ROWS, 20)
    session.conf.set(BROADCAST_BYTES, 700)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
