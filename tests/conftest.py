import os

import pytest

from tests import awkward_tables
from tests.support import session_settings
from tripcast.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tripcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task to mimic cluster behaviour.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths by lowering the hot-key threshold and disabling broadcasts."""
    settings = {
        HOT_KEY_ROWS_SETTING: "50",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
