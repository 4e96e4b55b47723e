"""Shared fixtures: one local Spark session and the folder of test data sets.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
data sets; it has no default.
"""

import os

import pytest

from patentscope.queries import OUTPUT_DIR_CONF
from patentscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4)
    # Queries that write put their run folders here instead of the warehouse.
    session.conf.set(OUTPUT_DIR_CONF, str(tmp_path_factory.mktemp("outputs")))
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
