from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark import SparkConf

    from sigframe.session import CHECKPOINT_KEY, build_session

    # The checkpoint folder is a static setting: give a private one only when
    # the installation names none.
    conf = {} if SparkConf().get(CHECKPOINT_KEY, None) else {CHECKPOINT_KEY: tempfile.mkdtemp(prefix="sigframe-tests-")}
    session = build_session("local[8]", "sigframe-tests", shuffle_partitions=8, conf=conf)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sigframe-test-")
