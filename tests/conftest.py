import os

import pytest

from flagfall.session import build_session
from tests import builders


def get_test_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Path to a dataset of about 55,000 trips covering a full year and its holdout period."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset like ``data_dir`` with a tenth of the trips."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """Path to a full-year dataset with missing values, duplicate rows and duplicate keys."""
    if not os.path.isdir(get_test_data_path("odd")):
        pytest.skip("TEST_DATA_DIR has no folder named odd.")
    return get_test_data_path("odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small dataset of hand-written edge cases."""
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the full-year and edge-case datasets."""
    return request.getfixturevalue(request.param)
