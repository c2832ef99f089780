"""A common interface for reading DataFrame, catalog table, Parquet and CSV sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import InputError
from tabwright.operators.cleaning import cast_columns
from tabwright.sources.csv_files import infer_types, read_csv_text
from tabwright.storage import exists, find_first_data_file

# A DataFrame, a Parquet or CSV path (file or directory), or a catalog table name prefixed with "table:".
Source = DataFrame | str
TABLE_PREFIX = "table:"


def detect_source_kind(spark: SparkSession, source: Source) -> str:
    """Return frame, table, parquet or csv; raise ``InputError`` if the source does not exist."""
    if isinstance(source, DataFrame):
        return "frame"
    if source.startswith(TABLE_PREFIX):
        if spark.catalog.tableExists(source.removeprefix(TABLE_PREFIX)):
            return "table"
    elif exists(spark, source):
        if source.rstrip("/").endswith(".parquet") or (
            find_first_data_file(spark, source) or ""
        ).endswith(".parquet"):
            return "parquet"
        return "csv"
    raise InputError(f"The input does not exist: {source}")


def open_source(spark: SparkSession, source: Source) -> tuple[DataFrame, str]:
    """Return the source as a DataFrame, with its kind from ``detect_source_kind``. CSV columns remain strings."""
    kind = detect_source_kind(spark, source)
    if kind == "frame":
        return source, kind
    if kind == "table":
        return spark.table(source.removeprefix(TABLE_PREFIX)), kind
    return (
        spark.read.parquet(source)
        if kind == "parquet"
        else read_csv_text(spark, source)
    ), kind


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source as a DataFrame, inferring column types for CSV."""
    df, kind = open_source(spark, source)
    return cast_columns(df, infer_types(df)) if kind == "csv" else df
