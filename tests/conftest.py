"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from hearthline.operators.chunks import CHUNK_ROWS_SETTING
from hearthline.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import session_settings

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request, sample_data, tmp_path_factory) -> str:
    """Return the input directory, parametrized over sample tables and small edge-case tables."""
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def short_chunks(spark):
    """Treat nearly every home as a skewed key, so small inputs cross many chunk boundaries."""
    overrides = {
        CHUNK_ROWS_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session_settings(spark, overrides):
        yield
