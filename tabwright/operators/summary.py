"""Summary statistics. Numeric statistics use finite values only, and quantiles are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabwright.concurrency import map_concurrently, run_concurrently
from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.functions.numeric import finite
from tabwright.operators.cleaning import (
    cast_columns,
    drop_missing,
    non_finite_to_null,
    nan_to_null,
)
from tabwright.operators.duplicates import count_duplicates
from tabwright.operators.frames import (
    group_columns_by_type,
    create_local_df,
    melt,
    melt_finite,
    select_columns,
)
from tabwright.operators.frequencies import (
    cardinality,
    count_values,
    select_most_frequent,
)
from tabwright.operators.joins import join_lookup
from tabwright.operators.missing import count_missing_by_column
from tabwright.operators.quantiles import QUARTILES, grouped_quantiles, quantile_table
from tabwright.operators.schema import infer_features, type_role
from tabwright.storage import materialise

PROFILE_SCHEMA = (
    "column_name string, role string, row_count bigint, duplicate_rows bigint, missing bigint, "
    "distinct_values bigint, mean double, median double, top_value string"
)


def summary_aggregates(value_col: str) -> list[Column]:
    """Build the ``mean``, ``deviation`` (sample standard deviation), ``min_value`` and ``max_value`` aggregates."""
    functions = {
        "mean": "avg",
        "deviation": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    return [
        F.expr(f"{function}({quote_identifier(value_col)}) AS {name}")
        for name, function in functions.items()
    ]


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    named: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per numeric column with ``n``, the ``summary_aggregates`` and the named quantiles."""
    columns = infer_features(df).numeric if columns is None else columns
    aggregates_df = (
        melt_finite(df, columns)
        .groupBy("column_name")
        .agg(*summary_aggregates("value"))
    )
    quantiles_df, stats_df = run_concurrently(
        df.sparkSession,
        lambda: quantile_table(df, columns, named),
        lambda: materialise(aggregates_df),
    )
    summary_df = join_lookup(quantiles_df, stats_df, ["column_name"])
    return select_columns(
        summary_df,
        ["column_name", "n", "mean", "deviation", "min_value", *named, "max_value"],
    )


def describe_indicator(
    one_count: Column, row_count: int, named: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Build the ``describe`` statistics for a 0/1 indicator column from its count of ones and its row count."""
    mean = one_count / row_count
    zero_count = row_count - one_count
    # In sorted order, the values change from 0 to 1 between indices zero_count - 1 and zero_count.
    probabilities = {"min_value": 0.0, **named, "max_value": 1.0}
    offsets = {
        name: p * (row_count - 1) - zero_count + 1 for name, p in probabilities.items()
    }
    return [
        F.lit(row_count).cast("bigint").alias("n"),
        mean.alias("mean"),
        F.sqrt(F.try_divide(mean * zero_count, F.lit(row_count - 1))).alias(
            "deviation"
        ),
        *(
            F.least(F.greatest(offset, F.lit(0.0)), F.lit(1.0)).alias(name)
            for name, offset in offsets.items()
        ),
    ]


def describe_by_group(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    named: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Describe one column for each ``by`` group with finite values; rows with a missing group key are skipped."""
    if not by:
        return describe(df, [value_col], named).filter("n > 0").drop("column_name")
    group_cols = quote_identifiers(by)
    values_df = (
        drop_missing(df, by)
        .select(*group_cols, finite(value_col).alias("_value"))
        .filter("_value IS NOT NULL")
    )
    stats_df = values_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"), *summary_aggregates("_value")
    )
    summary_df = stats_df.join(
        grouped_quantiles(values_df, "_value", by, named), list(by)
    )
    return select_columns(
        summary_df, [*by, "n", "mean", "deviation", "min_value", *named, "max_value"]
    )


def threshold_summary(df: DataFrame, value_col: str, threshold: float) -> DataFrame:
    """Return one row with the row count, the count of values strictly above ``threshold``, and the min and max."""
    values_df = nan_to_null(df.selectExpr(f"{quote_identifier(value_col)} AS value"))
    return values_df.agg(
        F.expr("count(*) AS row_count"),
        F.count_if(F.col("value") > threshold).alias("above"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of columns, over the ``n`` rows where both are finite.

    ``r`` is null if either column is constant on those rows. All pairs are computed in a single scan.
    """
    pairs = {
        f"pair_{index}": pair
        for index, pair in enumerate(combinations_with_replacement(columns, 2))
    }
    pairs_df = non_finite_to_null(df, columns).selectExpr(
        *(
            f"named_struct('x', {quote_identifier(a)}, 'y', {quote_identifier(b)}) AS {name}"
            for name, (a, b) in pairs.items()
        )
    )
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations_df = (
        melt(pairs_df, list(pairs))
        .selectExpr("column_name", "value.x", "value.y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL) AS r"
            ),
        )
    )
    cells = sorted(
        {
            (name, *ordered_pair)
            for name, (a, b) in pairs.items()
            for ordered_pair in ((a, b), (b, a))
        }
    )
    matrix_df = create_local_df(
        df.sparkSession, cells, "column_name string, column_a string, column_b string"
    )
    # Safe to broadcast: there is only one row per column pair.
    return matrix_df.join(
        F.broadcast(correlations_df), "column_name", "left"
    ).selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(column_a = column_b OR abs(r) > 1, signum(r), r) AS r",
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the mode of each column, breaking ties by the smallest value, or None if the column has no values."""
    mode_by_column = dict.fromkeys(columns)
    for names in group_columns_by_type(df, columns).values():
        mode_by_column.update(
            select_most_frequent(count_values(df, names))
            .select("column_name", "value")
            .collect()
        )
    return mode_by_column


def profile(df: DataFrame) -> DataFrame:
    """Profile an arbitrary DataFrame, choosing statistics by column type.

    Reports missing and distinct counts for every column, the mean and median for numeric columns, and
    the mode for categorical columns.
    """
    spark, (numeric, categorical) = df.sparkSession, infer_features(df)
    queries = [
        lambda: count_duplicates(df),
        lambda: count_missing_by_column(df),
        lambda: cardinality(df, df.columns),
    ]
    if numeric:
        queries.append(
            lambda: describe(df, numeric, {"median": 0.5}).select(
                "column_name", "mean", "median"
            )
        )
    if categorical:
        counts_df = count_values(
            cast_columns(df, dict.fromkeys(categorical, StringType())), categorical
        )
        queries.append(
            lambda: select_most_frequent(counts_df).selectExpr(
                "column_name", "value AS top_value"
            )
        )
    (duplicate_stats,), *column_stats = map_concurrently(
        spark, lambda query: query().collect(), queries
    )

    rows = {
        field.name: {
            "role": type_role(field.dataType),
            "duplicate_rows": duplicate_stats.duplicates,
        }
        for field in df.schema
    }
    for row in chain.from_iterable(column_stats):
        rows[row.column_name].update(row.asDict())
    schema = StructType.fromDDL(PROFILE_SCHEMA)
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows.values()],
        schema,
    )
