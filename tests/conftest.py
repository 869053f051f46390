"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("trafficlens-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="trafficlens-test-")


def log_line(ip, time, url, ua, method="GET", status="200", size="100", referer="-", protocol="HTTP/1.1"):
    """One access-log line in the production layout (values are made up for tests)."""
    return (
        f'{ip} - - [{time}] "{method} {url} {protocol}" {status} {size} "example.com" "{referer}" - '
        f'"{ua}" "-" 10.0.0.1:80 200 0.010 0.010'
    )
