from __future__ import annotations

import os
from pathlib import Path

import pytest

from footfall import Warehouse, build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a fractional-hour offset, distinct from UTC and business time, to expose session time zone bugs.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.export(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture
def stocked(spark, tmp_path):
    """Return a factory that creates a warehouse seeded with the given rows, keyed by table name."""

    def make_warehouse(**tables) -> Warehouse:
        return Warehouse(
            spark, tmp_path / "warehouse", made_up.export(tmp_path / "export", **tables)
        )

    return make_warehouse


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
