"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from depotwatch.session import build_session
from depotwatch.storage.folders import Folder
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")

# Tests run many tiny jobs, so runtime is dominated by compilation and the subprocesses of Hadoop's local file system.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-Xms2g",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST and a half-hour offset, neither of which may affect any result."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables, with edge-case rows added to each."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), samples / "sf0.001")


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    """Return a job output folder that does not exist yet."""
    return Folder(spark, str(tmp_path / "out"))
