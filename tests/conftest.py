"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from binderlake.schemas import TABLES
from binderlake.session import build_session
from binderlake.sources.dumps import CHUNK_BYTES_SETTING
from tests.awkward_tables import generate_edge_case_tables
from tests.damaged_files import write_corrupted_dumps
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in TABLES}
    )


@pytest.fixture(scope="session")
def damaged_dumps(tmp_path_factory) -> Path:
    return write_corrupted_dumps(tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def splitting_session(spark):
    """Return a session that reads files larger than 500 bytes in chunks."""
    session = spark.newSession()
    session.conf.set(CHUNK_BYTES_SETTING, 250)
    return session


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
