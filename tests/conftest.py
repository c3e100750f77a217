"""Shared Spark session and test-data location for the test suite."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]


def _builder():
    return (
        SparkSession.builder.master("local[4]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )


@pytest.fixture(scope="session")
def spark():
    # Python workers must import the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)
    session = _builder().getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        session = _builder().config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterflow-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")
