"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

import os
import tempfile

import pytest

from guildhall.session import build_session
from guildhall.sources.tables import Tables

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="guildhall-test-")
    session = build_session(
        app="guildhall-tests", master="local[8]", shuffle_partitions=8, checkpoint_dir=ckpt,
        extra={"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def small_db(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="session")
def odd_db(spark, odd_dir):
    return Tables(spark, odd_dir)
