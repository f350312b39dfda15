"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from meshcast.session import build_session
    scratch = tempfile.mkdtemp(prefix="meshcast-tests-", dir="/tmp")
    extra = {}
    from pyspark.sql import SparkSession
    if SparkSession.getActiveSession() is None:
        extra["spark.checkpoint.dir"] = os.path.join(scratch, "checkpoints")
    session = build_session("local[4]", 4, app="meshcast-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="meshcast-case-", dir="/tmp")
