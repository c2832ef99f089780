"""IQR outlier detection: an outlier is a finite value strictly more than ``k`` IQRs below Q1 or above Q3."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numeric import percent
from tabwright.operators.frames import melt_finite, select_columns
from tabwright.operators.joins import join_lookup
from tabwright.operators.quantiles import QUARTILES, quantile_table
from tabwright.operators.sketches import estimate_quantiles
from tabwright.storage import materialise

_IS_OUTLIER_SQL = "(value < lower_fence OR value > upper_fence)"


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    k: float = 1.5,
    min_count: int = 0,
    exact: bool = True,
) -> DataFrame:
    """Return a local DataFrame with each column's ``n``, quartiles, ``lower_fence`` and ``upper_fence``.

    The quartiles and fences are null for a column with fewer than ``min_count`` values. If ``exact`` is
    false, the quartiles are approximated in a single scan.
    """
    quartiles = (
        quantile_table(df, columns)
        if exact
        else estimate_quantiles(df, columns, QUARTILES)
    )
    masked_quartiles = {
        name: F.expr(f"IF(n >= {int(min_count)}, {name}, NULL)") for name in QUARTILES
    }
    fence_offset = F.expr("q3 - q1") * k
    fences = {
        "lower_fence": F.col("q1") - fence_offset,
        "upper_fence": F.col("q3") + fence_offset,
    }
    return materialise(quartiles.withColumns(masked_quartiles).withColumns(fences))


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float = 1.5,
    min_count: int = 0,
    exact: bool = True,
) -> DataFrame:
    """Return ``iqr_fences`` with the count, minimum, maximum and percentage of each column's outliers.

    ``pct_of_rows`` is relative to all rows and ``pct_of_values`` to the column's finite values.
    """
    fences = iqr_fences(df, columns, k, min_count, exact)
    outlier_stats = _aggregate_with_fences(
        df,
        fences,
        "count(*) AS row_count",
        f"count_if({_IS_OUTLIER_SQL}) AS outliers",
        f"min(value) FILTER (WHERE {_IS_OUTLIER_SQL}) AS min_outlier",
        f"max(value) FILTER (WHERE {_IS_OUTLIER_SQL}) AS max_outlier",
    ).fillna({"outliers": 0})
    pct_cols = {
        "pct_of_rows": percent("outliers", "row_count"),
        "pct_of_values": percent("outliers", "n"),
    }
    return outlier_stats.withColumns(pct_cols).drop("median", "row_count")


def outlier_rows(df: DataFrame, key: str, fences: DataFrame) -> DataFrame:
    """Return one row per value outside its column's ``iqr_fences``, with its key and both fences."""
    outliers = _join_values_to_fences(df, fences, [key]).filter(_IS_OUTLIER_SQL)
    return select_columns(
        outliers, [key, "column_name", "value", "lower_fence", "upper_fence"]
    )


def box_stats(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute box plot statistics for each column in the ``iqr_fences`` output that has finite values.

    A whisker ends at the most extreme value within its fence, but never inside the box. Use
    ``outlier_rows`` to list the points beyond the whiskers.
    """
    stats = _aggregate_with_fences(
        df,
        fences,
        "min(value) FILTER (WHERE value >= lower_fence) AS lowest_inside",
        "max(value) FILTER (WHERE value <= upper_fence) AS highest_inside",
        "count_if(value < lower_fence) AS points_below",
        "count_if(value > upper_fence) AS points_above",
    )
    return stats.filter("n > 0").selectExpr(
        "column_name",
        "n",
        "least(lowest_inside, q1) AS lower_whisker",
        *QUARTILES,
        "greatest(highest_inside, q3) AS upper_whisker",
        "points_below",
        "points_above",
    )


def _join_values_to_fences(
    df: DataFrame, fences: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    columns = [row.column_name for row in fences.collect()]
    return join_lookup(
        melt_finite(df, columns, id_cols), fences, ["column_name"], "inner"
    )


def _aggregate_with_fences(
    df: DataFrame, fences: DataFrame, *aggregates: str
) -> DataFrame:
    """Join per-column aggregates of the values to ``fences``; the broadcast side has one row per column."""
    per_column = (
        _join_values_to_fences(df, fences)
        .groupBy("column_name")
        .agg(*map(F.expr, aggregates))
    )
    return fences.join(F.broadcast(per_column), "column_name", "left")
