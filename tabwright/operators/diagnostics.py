"""Regression error diagnostics for a DataFrame with ``actual`` and ``predicted`` columns.

``by`` lists the grouping columns that identify each model. It may be empty, and the groups may be heavily
skewed. Several functions scan their input more than once, so checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers
from tabwright.functions.normal import normal_quantile, plotting_position
from tabwright.functions.numeric import is_finite
from tabwright.operators.frames import select_columns, scalar
from tabwright.operators.histograms import BinAxis, histogram
from tabwright.operators.joins import add_group_aggregates
from tabwright.operators.quantiles import grouped_quantiles
from tabwright.operators.ranking import add_row_number, top_k_per_group
from tabwright.operators.summary import describe_by_group
from tabwright.storage import checkpoint, materialise


def with_residuals(scored_df: DataFrame) -> DataFrame:
    """Add ``residual`` (actual minus predicted) and ``abs_error``."""
    residual = F.expr("actual - predicted")
    return scored_df.withColumns({"residual": residual, "abs_error": F.abs(residual)})


def residual_histogram(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Return the ``histogram`` of each group's residuals."""
    return histogram(with_residuals(scored_df), "residual", bins, by)


def error_stats(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, median, sample standard deviation, maximum and 95th percentile of absolute errors."""
    stats_df = describe_by_group(
        with_residuals(scored_df), "abs_error", by, {"median": 0.5, "p95": 0.95}
    )
    return stats_df.selectExpr(
        *quote_identifiers(by),
        "n",
        "mean",
        "median",
        "deviation",
        "max_value AS max_error",
        "p95",
    )


def worst_predictions(
    scored_df: DataFrame, key: str, by: Sequence[str] = (), k: int = 20
) -> DataFrame:
    """Return the ``k`` rows per group with the largest absolute error, breaking ties by ascending key."""
    return top_k_per_group(
        _filter_finite_residuals(scored_df), by, [-F.col("abs_error"), key], k
    )


def qq_table(scored_df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return Q-Q plot data: each residual with its ascending rank and ``normal_quantile``.

    ``slope`` and ``intercept`` define the group's least-squares line; they are null for single-row groups.
    """
    residuals_df = select_columns(
        _filter_finite_residuals(scored_df), [*by, key, "residual"]
    )
    points_df = checkpoint(
        add_row_number(residuals_df, ["residual", key], by, size="_rows")
        .withColumn("_probability", plotting_position("position", "_rows"))
        .withColumn("normal_quantile", normal_quantile("_probability"))
        .drop("_rows", "_probability")
    )
    with_fit_df = add_group_aggregates(
        points_df,
        by,
        slope=F.regr_slope("residual", "normal_quantile"),
        intercept=F.regr_intercept("residual", "normal_quantile"),
    )
    return select_columns(
        with_fit_df,
        [*by, "position", key, "residual", "normal_quantile", "slope", "intercept"],
    )


def error_by_actual(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Return the mean prediction and error for each non-empty bin of the actual value.

    ``median_error`` and ``p95_error`` are computed over the whole group, as a baseline for the bins.
    """
    residuals_df = _filter_finite_residuals(scored_df)
    axis = BinAxis("actual", bins)
    mean_exprs = (
        f"avg({name}) AS mean_{name}"
        for name in ("actual", "predicted", "residual", "abs_error")
    )
    binned_df = (
        add_group_aggregates(residuals_df, by, **axis.range())
        .groupBy(*quote_identifiers(by), axis.bin().alias("bin"))
        .agg(F.expr("count(*) AS n"), *map(F.expr, mean_exprs))
    )
    quantiles_df = grouped_quantiles(
        residuals_df, "abs_error", by, {"median_error": 0.5, "p95_error": 0.95}
    )
    if by:
        return binned_df.join(quantiles_df, list(by), "left")
    quantiles_df = materialise(quantiles_df)
    return binned_df.withColumns(
        {name: scalar(quantiles_df, name) for name in quantiles_df.columns}
    )


def _filter_finite_residuals(scored_df: DataFrame) -> DataFrame:
    return with_residuals(scored_df).filter(is_finite("residual"))
