"""Shared fixtures: one local session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest

from workpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "workpulse-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="workpulse-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="workpulse-case-")
