"""Shared fixtures: a local session and the folders of test tables."""

from __future__ import annotations

import os

import pytest

from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    for path in (f"{data_root}/odd", os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(path):
            return path
    return f"{data_root}/sf0.001"
