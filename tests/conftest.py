"""Shared fixtures: one local Spark session and table folders at three scales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.oracle import data_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("eventmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def pytest_report_header(config):
    return f"TEST_DATA_DIR={os.environ.get('TEST_DATA_DIR')}"
