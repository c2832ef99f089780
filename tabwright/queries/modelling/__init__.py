"""Training and tuning the survival classifiers and the rent regressors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabwright.models.training import predict
from tabwright.plans import classification
from tabwright.plans.passengers import (
    CATEGORICAL_PCLASS_FEATURES,
    FEATURE_ENGINEERING,
    ENGINEERING_MISSING_RELATIVES_AS_ZERO,
    NUMERIC_ONLY_FEATURES,
    PASSENGERS,
    ENGINEERING_WITH_IS_ALONE,
)
from tabwright.plans.rentals import EXTREME_RENT_THRESHOLD, RENTALS
from tabwright.queries.tables import read_table
from tabwright.sources.outputs import OutputFolder


def baseline_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the logistic regression baseline on an 80/20 train/test split of the passengers."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return classification.evaluate_baseline_classifier(
        spark, passengers_df, PASSENGERS
    ).drop("feature_count")


def numeric_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression baseline using only the five numeric features."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return classification.evaluate_baseline_classifier(
        spark, passengers_df, PASSENGERS, NUMERIC_ONLY_FEATURES
    ).drop("feature_count")


def class_category_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression baseline with passenger class as a categorical feature."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return classification.evaluate_baseline_classifier(
        spark, passengers_df, PASSENGERS, CATEGORICAL_PCLASS_FEATURES
    )


def wide_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline with name, ticket and cabin included, so the feature count grows with the data."""
    return classification.evaluate_all_columns_classifier(
        spark, read_table(spark, data_dir, "passengers"), PASSENGERS
    )


def travelling_alone_survival_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each labelled passenger's survival probability, adding title, family size and is-alone features."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return classification.engineered_classifier(
        spark, passengers_df, PASSENGERS, ENGINEERING_WITH_IS_ALONE, output_dir
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic regression baseline on five stratified folds, refitting preprocessing per fold."""
    metrics_df = classification.cross_validate(
        read_table(spark, data_dir, "passengers"), PASSENGERS
    )
    return metrics_df.select("fold", "n", "positives", "accuracy", "f1")


def score_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline on all labelled passengers and return deduplicated predictions for new passengers."""
    model = classification.fit_logistic(
        _load_training_passengers(spark, data_dir), PASSENGERS
    )
    return predict(
        model, read_table(spark, data_dir, "new_passengers"), [PASSENGERS.key]
    ).distinct()


def _load_training_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.filter_labelled_rows(
        read_table(spark, data_dir, "passengers"), PASSENGERS
    )
