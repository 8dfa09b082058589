"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from musterline import build_session
from tests.odd_tables import make_edge_case_sample
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            # Full JIT optimization and detailed plans are just overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return make_edge_case_sample().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def at_scale(spark):
    """Simulate large-table plans by disabling automatic broadcasts and partition coalescing."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
