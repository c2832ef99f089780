"""Exact quantiles, interpolated linearly at position ``p * (n - 1)`` of the ``n`` sorted finite values.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory, so this module
avoids it.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers
from tabwright.functions.numeric import finite
from tabwright.operators.frames import create_local_df
from tabwright.operators.ranking import RANGE_ID, assign_ranges
from tabwright.operators.selection import OrderStatistics, Series

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class ColumnQuantiles(NamedTuple):
    """A column's finite value count and its quantiles, which are None if the count is zero."""

    n: int
    values: list[float | None]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, ColumnQuantiles]:
    """Compute quantiles of whole columns. All columns share the same few scans and no rows are shuffled."""
    _validate_probabilities(probabilities)
    if not columns:
        return {}
    order_stats = OrderStatistics(df, columns)
    positions = {
        series: [p * (n - 1) for p in probabilities]
        for series, n in order_stats.sizes.items()
    }
    values_by_rank = order_stats.values_at(
        (series, round_fn(position))
        for series in positions
        for position in positions[series]
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(series: Series, position: float) -> float:
        lower = values_by_rank[series, math.floor(position)]
        upper = values_by_rank[series, math.ceil(position)]
        return float(lower + (upper - lower) * (position - math.floor(position)))

    result = {name: ColumnQuantiles(0, [None] * len(probabilities)) for name in columns}
    for series, n in order_stats.sizes.items():
        result[series.column] = ColumnQuantiles(
            n, [interpolate(series, pos) for pos in positions[series]]
        )
    return result


def quantile_table(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return a local DataFrame with one row per column: ``column_name``, ``n`` and each named quantile."""
    quantiles_by_column = column_quantiles(df, columns, list(quantiles.values()))
    fields = [
        "column_name string",
        "n bigint",
        *(f"{name} double" for name in quote_identifiers(quantiles)),
    ]
    rows = [(name, n, *values) for name, (n, values) in quantiles_by_column.items()]
    return create_local_df(df.sparkSession, rows, ", ".join(fields))


def grouped_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per ``by`` group that has finite values, with each named quantile.

    Handles high-cardinality and heavily skewed groups. Large groups are range-partitioned by value, and
    only the ranges containing a requested position are shuffled and sorted. Duplicate values are
    pre-aggregated into counts.
    """
    _validate_probabilities(quantiles.values())
    group_cols = quote_identifiers(by)
    values_df = df.select(*group_cols, finite(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    positions = {name: f"{float(p)!r}D * (_total - 1)" for name, p in quantiles.items()}
    range_filters = (
        f"(ceil({pos}) >= _before AND floor({pos}) < _before + _size)"
        for pos in positions.values()
    )
    counts = (
        assign_ranges(values_df, ["_value"], by)
        .filter(" OR ".join(["_total IS NULL", *range_filters]))
        .groupBy(RANGE_ID, *group_cols, "_value")
        .agg(
            F.expr("count(*) AS _copies"),
            F.expr("max(_before) AS _before"),
            F.expr("max(_total) AS _total"),
        )
    )
    range_window = Window.partitionBy(RANGE_ID, *group_cols)
    count_sum = F.sum("_copies")
    cumulative_count = F.col("_before") + count_sum.over(range_window.orderBy("_value"))
    ranked = counts.withColumns(
        {
            "_end": cumulative_count,
            "_total": F.coalesce("_total", count_sum.over(range_window)),
        }
    )

    def interpolate(pos: str) -> str:
        lower, upper = (
            f"min(_value) FILTER (WHERE _end > {round_fn}({pos}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"

    return ranked.groupBy(*group_cols).agg(
        *(F.expr(interpolate(pos)).alias(name) for name, pos in positions.items())
    )


def _validate_probabilities(probabilities: Collection[float]) -> None:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"Quantile probabilities must lie between 0 and 1, not {list(probabilities)}"
        )
