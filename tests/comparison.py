"""Compare Spark and DuckDB results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, in order, and the same rows as ``sql`` run over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        actual = result.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(
        zip(*actual.to_pydict().values()),
        zip(*expected.to_pydict().values()),
        f"in {data_dir}",
    )


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Assert that both collections contain the same rows, including duplicates, in any order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} {context}: {actual[:5]}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted} {context}"


def _sort_key(row: tuple) -> list[str]:
    return [_as_text(value) for value in row]


def _as_text(value) -> str:
    if isinstance(value, float):
        return f"{round(value, 7) + 0.0:.7g}"
    return str(value.timestamp() if isinstance(value, datetime.datetime) else value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
