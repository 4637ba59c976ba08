import os
from pathlib import Path

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession for all tests. Uses a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        spark.conf.set(key, value)
