import os
from pathlib import Path

import pytest

from oddbeat.session import build_session, overridden_settings
from tests.support import hostile


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Use a fractional-hour UTC offset to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, small_dir):
    return hostile.write_data_folder(tmp_path_factory.mktemp("hostile"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return hostile.write_data_folder(
        tmp_path_factory.mktemp("empty"), small_dir, empty=True
    )


@pytest.fixture
def tight_limits(spark):
    with overridden_settings(spark, hostile.TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
