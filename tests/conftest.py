"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.builders import write_dataset
from tests.dirty import generate_dirty_tables
from tidelex.support.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # A half-hour offset with daylight saving exposes code that depends on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
