"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    from changefeed.session import session_builder

    ck = tempfile.mkdtemp(prefix="changefeed-tests-")
    s = (session_builder("changefeed-tests", master="local[4]", shuffle_partitions=4)
         .config("spark.checkpoint.dir", ck)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_dir_01():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="changefeed-scratch-")
