"""Exploratory analysis of survival and rent: rates, grouped statistics and chart data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tabwright.operators import histograms, rates, summary
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.frames import union_results
from tabwright.operators.ranking import add_row_number
from tabwright.plans.exploration import (
    explore_binary_target,
    feature_target_grids,
    target_box_plots,
    target_histograms,
)
from tabwright.plans.passengers import (
    FAMILY_SIZE_STEP,
    EXPLORATION_CONFIG,
    PASSENGERS,
    TITLE_STEP,
    clean_for_analysis,
)
from tabwright.plans.rentals import RENTALS
from tabwright.queries.tables import (
    read_labelled_passengers,
    read_table,
    read_rentals_with_rent,
)
from tabwright.sources.outputs import OutputFolder


def explore_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise class balance, survival rates, extreme groups, missing values and age outliers, and save them."""
    return explore_binary_target(
        spark,
        read_table(spark, data_dir, "passengers"),
        PASSENGERS,
        EXPLORATION_CONFIG,
        output_dir,
    )


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers valid for analysis, with free-text columns dropped and values normalised."""
    return clean_for_analysis(read_table(spark, data_dir, "passengers"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance between survivors and non-survivors."""
    return rates.class_balance(
        read_table(spark, data_dir, "passengers"), PASSENGERS.target
    )


def survival_rate_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by passenger class and sex, with subtotals for each."""
    passengers_df = clean_for_analysis(read_table(spark, data_dir, "passengers"))
    return rates.target_rate(
        passengers_df, PASSENGERS.target, ["pclass", "sex"], margins=True
    ).selectExpr(
        "CASE WHEN sex IS NULL THEN 'class' WHEN pclass IS NULL THEN 'sex' ELSE 'class_and_sex' END AS level",
        "pclass",
        "sex",
        "n",
        "positives AS survivors",
        "rate",
    )


def survival_by_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint and marginal survival rates by title and family size."""
    passengers_df = replace(FAMILY_SIZE_STEP, missing_as_zero=True).transform(
        read_labelled_passengers(spark, data_dir)
    )
    rates_df = rates.target_rate_with_marginals(
        TITLE_STEP.transform(passengers_df), PASSENGERS.target, ["title", "family_size"]
    )
    return rates_df.withColumnRenamed("family_size_rate", "family_rate")


def describe_age_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age summary statistics for survivors and non-survivors."""
    return summary.describe_by_group(
        read_labelled_passengers(spark, data_dir), "age", [PASSENGERS.target]
    )


def describe_rent_by_outcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rent statistics per postal district, even when group sizes are skewed."""
    return summary.describe_by_group(
        read_table(spark, data_dir, "rentals"), RENTALS.target, ["outcode"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric rental features and rent."""
    return summary.correlation_matrix(
        read_rentals_with_rent(spark, data_dir),
        [*RENTALS.features.numeric, RENTALS.target],
    )


def rent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of rent and log rent."""
    return target_histograms(read_table(spark, data_dir, "rentals"), RENTALS)


def age_histograms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin age histograms per outcome, with both shared (for stacking) and per-outcome bin edges."""
    passengers_df = read_labelled_passengers(spark, data_dir)
    target_col = PASSENGERS.target
    histograms_by_binning = {
        "shared": histograms.stacked_histogram(
            passengers_df, "age", target_col, bins=30
        ),
        "own": histograms.histogram(passengers_df, "age", bins=30, by=[target_col]),
    }
    return union_results(histograms_by_binning, "edges")


def age_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age density per outcome over 30 shared bins."""
    return histograms.density_by_class(
        read_table(spark, data_dir, "passengers"),
        "age",
        PASSENGERS.target,
        classes=[0, 1],
    )


def rent_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for rent and log rent, and save the outliers beyond the whiskers."""
    return target_box_plots(
        read_table(spark, data_dir, "rentals"),
        RENTALS,
        OutputFolder.at(spark, output_dir),
    )


def feature_rent_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50x50 2D histogram of each numeric feature against log rent, in place of scatter plots."""
    return feature_target_grids(read_table(spark, data_dir, "rentals"), RENTALS)


def rank_rentals_by_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rentals by descending rent, overall and within each district, with nulls last."""
    rentals_df = nan_to_null(
        read_table(spark, data_dir, "rentals").select("rental_id", "outcode", "rent")
    )
    sort_keys = [F.isnull("rent"), -F.col("rent"), "rental_id"]
    return add_row_number(
        add_row_number(rentals_df, sort_keys),
        sort_keys,
        ["outcode"],
        "outcode_position",
    )
