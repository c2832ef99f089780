"""Shared fixtures: the Spark session, test datasets and DataFrame factories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabwright.operators.frames import create_local_df
from tabwright.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory) -> str:
    tables = {name: table[::-1] for name, table in awkward_tables.build().items()}
    return awkward_tables.write(tmp_path_factory.mktemp("reordered"), tables)


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("hollow"), awkward_tables.hollow(awkward_tables.build())
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in awkward_tables.build().items()}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows, with multiple partitions like a table read from storage."""
    return lambda schema, rows: create_local_df(spark, rows, schema).repartition(3)


@pytest.fixture
def evaluate(spark):
    """Apply a column function to a list of values and return the results in order."""

    def run(function, data_type, values):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function("x")).collect()]

    return run


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Disable size-based optimisations so that small tables exercise the large-table code paths."""
    monkeypatch.setattr("tabwright.storage.PIN_BYTES", -1)
    monkeypatch.setattr("tabwright.operators.joins.BROADCAST_BYTES", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
