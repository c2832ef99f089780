"""Missing value profiling. Null and NaN count as missing; infinities and empty strings do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.functions.numeric import percent
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.splits import assign_equal_bands


def count_missing_by_column(
    df: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return ``column_name``, ``present``, ``missing`` and ``row_count`` per ``by`` group and non-grouping column.

    All columns are counted in a single aggregation, along with any group-level ``extra_aggs``.
    """
    columns = [name for name in df.columns if name not in by]
    non_null_counts = F.expr(
        f"array({', '.join(f'count({name})' for name in quote_identifiers(columns))})"
    )
    totals = (
        nan_to_null(df)
        .groupBy(*quote_identifiers(by))
        .agg(
            F.map_from_arrays(F.lit(columns), non_null_counts).alias("_counts"),
            F.expr("count(*) AS row_count"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    per_column = totals.selectExpr(
        "*", "explode(_counts) AS (column_name, present)"
    ).drop("_counts")
    return per_column.withColumn("missing", F.expr("row_count - present"))


def missing_report(
    df: DataFrame, only_missing: bool = False, digits: int = 2
) -> DataFrame:
    """Rank columns by missing value count, with exact and rounded percentages."""
    # The collected list is bounded: it has one entry per input column.
    summary = count_missing_by_column(df).selectExpr(
        "sort_array(collect_list((present, column_name, missing, row_count))) AS columns",
        "sum(missing) AS missing_cells",
        "sum(row_count) AS cells",
    )
    ranked = summary.selectExpr("missing_cells", "cells", "posexplode(columns)").select(
        "*", "col.*"
    )
    report = ranked.select(
        "column_name",
        (F.col("pos") + 1).alias("position"),
        "missing",
        percent("missing", "row_count").alias("missing_pct"),
        percent("missing", "row_count", digits).alias("rounded_pct"),
        percent("missing_cells", "cells").alias("table_missing_pct"),
    )
    return report.filter("missing > 0") if only_missing else report


def summarise_missing_cells(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count``, ``cells``, ``missing_cells`` and ``missing_pct``."""
    totals = count_missing_by_column(df).selectExpr(
        "max(row_count) AS row_count",
        "sum(row_count) AS cells",
        "sum(missing) AS missing_cells",
    )
    return totals.withColumn("missing_pct", percent("missing_cells", "cells"))


def missing_matrix(df: DataFrame, key: str, only_missing: bool = False) -> DataFrame:
    """Return ``key`` and a missing indicator per column (1 if missing, else 0), for plotting as a heat map."""
    columns = [name for name in df.columns if name != key]
    if only_missing:
        cols_with_missing = {
            row.column_name
            for row in count_missing_by_column(df).filter("missing > 0").collect()
        }
        columns = [name for name in columns if name in cols_with_missing]
    indicator_exprs = (
        f"CAST({name} IS NULL AS INT) AS {name}" for name in quote_identifiers(columns)
    )
    return nan_to_null(df).selectExpr(quote_identifier(key), *indicator_exprs)


def missing_share_by_band(df: DataFrame, key: str, bands: int = 100) -> DataFrame:
    """Compute each column's missing fraction in equal-sized bands of rows, for a heat map of a large table.

    Each band holds consecutive rows in ``key`` order. Columns with no missing values are omitted.
    """
    banded = assign_equal_bands(df, key, bands, "_band")
    counts = count_missing_by_column(
        banded,
        ["_band"],
        first_id=F.min(quote_identifier(key)),
        last_id=F.max(quote_identifier(key)),
    )
    return (
        counts.withColumn(
            "_anywhere", F.sum("missing").over(Window.partitionBy("column_name"))
        )
        .filter("_anywhere > 0")
        .selectExpr(
            "_band AS band",
            "column_name",
            "first_id",
            "last_id",
            "row_count",
            "missing",
            "missing / row_count AS missing_share",
        )
    )
