"""Projections and filters for cleaning raw tables. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from tabwright.errors import LeakageError
from tabwright.functions.columns import quote_identifiers, column, quote_identifier
from tabwright.functions.numeric import (
    finite,
    is_finite,
    parse_decimal,
    parse_whole_number,
)
from tabwright.operators.frames import select_columns

BINARY_LABELS = (0, 1)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float columns. Spark treats NaN as greater than any number, not as missing."""
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quote_identifier(name)}, NULL)")
            for name in _get_float_columns(df)
        }
    )


def non_finite_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop the rows that are null or NaN in any of the listed columns."""
    # Unlike dropna, these null checks are pushed down to the file scan.
    not_null = (f"{name} IS NOT NULL" for name in quote_identifiers(subset))
    not_nan = (
        f"NOT isnan({quote_identifier(name)})"
        for name in _get_float_columns(df)
        if name in subset
    )
    return df.filter(" AND ".join(["true", *not_null, *not_nan]))


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN in each listed column with its fill value."""
    return (
        df.fillna({quote_identifier(name): value for name, value in values.items()})
        if values
        else df
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double; unparseable and non-finite values become null."""
    columns = list(columns)
    return non_finite_to_null(
        cast_columns(df, dict.fromkeys(columns, DoubleType())), columns
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the columns to the given types; values that cannot be cast become null.

    A string must be a plain decimal or infinity to cast to a float, and a whole number to cast to an integer.
    """
    types = {
        name: target_type
        for name, target_type in types.items()
        if df.schema[name].dataType != target_type
    }
    string_columns = [
        name for name in types if isinstance(df.schema[name].dataType, StringType)
    ]
    df = _parse_columns(
        df,
        [name for name in string_columns if isinstance(types[name], IntegralType)],
        parse_whole_number,
    )
    float_columns = [
        name
        for name in string_columns
        if isinstance(types[name], (FloatType, DoubleType))
    ]
    df = _parse_columns(
        df, float_columns, lambda text: parse_decimal(text, infinities=True)
    )
    return df.withColumns(
        {
            name: column(name).try_cast(target_type)
            for name, target_type in types.items()
        }
    )


def check_no_leakage(features: Iterable[str], leakage_columns: Iterable[str]) -> None:
    """Raise ``LeakageError`` if a feature is a leakage column, ignoring case and surrounding whitespace."""
    forbidden_names = {name.strip().lower() for name in leakage_columns}
    leaking_features = [
        name for name in features if name.strip().lower() in forbidden_names
    ]
    if leaking_features:
        raise LeakageError(
            f"These columns give the target away and cannot be features: {leaking_features}"
        )


def select_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    leakage_columns: Iterable[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Check for target leakage, then select the ``keep`` columns, the features and the target."""
    check_no_leakage(features, [target, *leakage_columns])
    return select_columns(df, dict.fromkeys([*keep, *features, target]))


def filter_binary_labels(df: DataFrame, label: str) -> DataFrame:
    """Keep the rows labelled 0 or 1."""
    return df.filter(column(label).isin(*BINARY_LABELS))


def with_log_target(df: DataFrame, target: str, output_column: str) -> DataFrame:
    """Keep the rows whose target is finite and above -1, and add ``ln(1 + target)`` as ``output_column``."""
    return df.filter(is_finite(target) & (column(target) > -1)).withColumn(
        output_column, F.log1p(column(target))
    )


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def _parse_columns(
    df: DataFrame, columns: Sequence[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Parse the columns as a single array. Repeating the parser per column would generate too much code to compile."""
    if not columns:
        return df
    parsed_df = df.withColumn(
        "_parsed", F.transform(F.array(*quote_identifiers(columns)), parser)
    )
    return parsed_df.withColumns(
        {name: F.expr(f"_parsed[{index}]") for index, name in enumerate(columns)}
    ).drop("_parsed")
