"""Data quality profiling: shapes, types, missing values, duplicates, distributions and outliers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.concurrency import map_concurrently
from tabwright.operators import (
    duplicates,
    frequencies,
    missing,
    outliers,
    sketches,
    summary,
)
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.frames import union_results, union_all
from tabwright.operators.quantiles import QUARTILES
from tabwright.operators.ranking import head
from tabwright.operators.schema import infer_features, summarise_schema
from tabwright.plans.exploration import MIN_VALUES_FOR_OUTLIERS, quality_report
from tabwright.plans.passengers import FREE_TEXT_COLUMNS, PASSENGERS
from tabwright.plans.rentals import EXTREME_RENT_THRESHOLD, RENTALS
from tabwright.queries.tables import read_table, read_rentals_with_rent

_RENTAL_NUMERIC_COLUMNS = (*RENTALS.features.numeric, RENTALS.target)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shape and each column's type family, modelling role and non-missing count."""
    roles = PASSENGERS.roles | RENTALS.roles
    return _apply_per_table(
        spark,
        data_dir,
        ["passengers", "rentals", "new_rentals"],
        lambda df: summarise_schema(df, roles),
    )


def first_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the passenger table."""
    return nan_to_null(head(read_table(spark, data_dir, "passengers"), PASSENGERS.key))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the passenger and rental tables by missing value count."""
    return _apply_per_table(
        spark, data_dir, ["passengers", "rentals"], missing.missing_report
    )


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each missing cell of the passenger table with 1, for a heat map."""
    return missing.missing_matrix(
        read_table(spark, data_dir, "passengers"), PASSENGERS.key
    )


def missingness_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the rental table's missing value heat map to 100 buckets of consecutive rows."""
    return missing.missing_share_by_band(
        read_table(spark, data_dir, "rentals"), RENTALS.key
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rentals with duplicate features and rent, flagging occurrences after the first."""
    return duplicates.find_duplicate_rows(
        RENTALS.modelling_table(read_rentals_with_rent(spark, data_dir)), RENTALS.key
    )


def duplicate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten duplicate passenger rows, comparing all columns except the ID."""
    return duplicates.preview_duplicates(
        read_table(spark, data_dir, "passengers"), PASSENGERS.key
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, quartiles and the 95th percentile for each numeric rental column."""
    rentals_df = read_table(spark, data_dir, "rentals").drop(RENTALS.key)
    stats_df = summary.describe(rentals_df, named=QUARTILES | {"p95": 0.95})
    return stats_df.select(*stats_df.drop("p95").columns, "p95")


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values and the distinct count of each passenger string column."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return frequencies.top_values(
        passengers_df, infer_features(passengers_df).categorical
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full value counts of each categorical rental feature."""
    return frequencies.value_counts(
        read_rentals_with_rent(spark, data_dir), RENTALS.features.categorical
    )


def first_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct values in order of appearance: the first five per numeric column, all per categorical column."""
    passengers_df = read_table(spark, data_dir, "passengers")
    key = PASSENGERS.key
    numeric_df = frequencies.distinct_values(
        passengers_df, [PASSENGERS.target, *PASSENGERS.features.numeric], key, limit=5
    )
    categorical_df = frequencies.distinct_values(
        passengers_df, PASSENGERS.features.categorical, key
    )
    dfs = [
        numeric_df.withColumnRenamed("value", "number_value"),
        categorical_df.withColumnRenamed("value", "text_value"),
    ]
    return union_all(dfs).select(
        "column_name",
        "position",
        "number_value",
        "text_value",
        "first_id",
        "distinct_values",
    )


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier counts and bounds for age and fare using the interquartile range (IQR) rule."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return outliers.iqr_outliers(
        passengers_df, ["age", "fare"], min_count=MIN_VALUES_FOR_OUTLIERS
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each numeric rental value outside its column's IQR fences."""
    rentals_df = read_rentals_with_rent(spark, data_dir)
    return outliers.outlier_rows(
        rentals_df,
        RENTALS.key,
        outliers.iqr_fences(rentals_df, _RENTAL_NUMERIC_COLUMNS),
    )


def rental_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rental dataset's missing values, duplicates, outliers and extreme rents."""
    return quality_report(
        read_table(spark, data_dir, "rentals"), RENTALS, EXTREME_RENT_THRESHOLD
    )


def profile_any_table(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ("lineitem", "events")
) -> DataFrame:
    """Profile arbitrary tables without a key or dataset configuration, choosing statistics by column type."""
    return _apply_per_table(spark, data_dir, tables, summary.profile)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 95th percentile of numeric rental columns in one scan, within 0.1% rank error."""
    rentals_df = read_table(spark, data_dir, "rentals")
    probabilities = {
        str(percentile): percentile / 100 for percentile in (25, 50, 75, 95)
    }
    estimates_df = sketches.estimate_quantiles(
        rentals_df, infer_features(rentals_df, [RENTALS.key]).numeric, probabilities
    )
    return estimates_df.unpivot(
        ["column_name", "n"], None, "percentile", "estimate"
    ).selectExpr(
        "column_name", "CAST(percentile AS INT) AS percentile", "n", "estimate"
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to detect identifier-like columns before encoding."""
    return _apply_per_table(
        spark, data_dir, ["passengers", "rentals"], sketches.estimate_cardinality
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with an estimated frequency above 0.2% in high-cardinality string columns."""
    columns_by_table = {"passengers": FREE_TEXT_COLUMNS, "rentals": ["outcode"]}
    return union_all(
        sketches.estimate_frequent_values(read_table(spark, data_dir, table), columns)
        for table, columns in columns_by_table.items()
    )


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outliers in the numeric rental columns using approximate quartiles."""
    summary_df = outliers.iqr_outliers(
        read_rentals_with_rent(spark, data_dir), _RENTAL_NUMERIC_COLUMNS, exact=False
    )
    return summary_df.select(
        "column_name", "n", "q1", "q3", "lower_fence", "upper_fence", "outliers"
    )


def _apply_per_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = map_concurrently(
        spark, lambda name: operator(read_table(spark, data_dir, name)), tables
    )
    return union_results(dict(zip(tables, results)), "table_name")
