import os
from pathlib import Path

import pytest

from linkledger.operators.crowding import MAX_ROWS_SETTING
from linkledger.session import build_session
from tests.rows import write_tables
from tests.tangle import EdgeCaseDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=400m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so pick one that no site uses.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    )


@pytest.fixture(scope="session")
def tangle():
    return EdgeCaseDataGenerator(seed=int(os.environ.get("TANGLE_SEED", "1"))).tables


@pytest.fixture(scope="session")
def tangle_dir(tangle, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tangle"), **tangle)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crowded(configure):
    """Lower the skew threshold so that only the most active visitors in the edge-case dataset are hot keys."""
    configure({MAX_ROWS_SETTING: "35"})
