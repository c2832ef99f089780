"""Streaming jobs over incoming rentals, passengers and predictions.

Each call processes the available files and then stops. Pass the same ``output_dir`` again to resume.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import classification
from tabwright.plans.passengers import NUMERIC_ONLY_FEATURES, PASSENGERS
from tabwright.plans.rentals import RENTALS
from tabwright.preprocessing import Preprocessor, PreprocessorModel
from tabwright.queries.tables import read_table, stream_table
from tabwright.streaming import jobs


def stream_rental_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update missing-value counts and summary statistics for the ten rental features."""
    return jobs.maintain_profile(
        stream_table(spark, data_dir, "new_rentals"), RENTALS.features, output_dir
    )


def stream_survival_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival once for each incoming passenger, using a pre-trained logistic regression model."""

    def fit_model() -> PipelineModel:
        train_df = classification.filter_labelled_rows(
            read_table(spark, data_dir, "passengers"), PASSENGERS
        )
        return classification.fit_logistic(train_df, PASSENGERS, NUMERIC_ONLY_FEATURES)

    passenger_stream = stream_table(spark, data_dir, "new_passengers")
    return jobs.score_stream(
        passenger_stream, fit_model, PASSENGERS.key, "booked_at", output_dir
    )


def stream_classifier_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each classifier's daily confusion matrix and metrics as its predictions are logged."""
    predictions = stream_table(spark, data_dir, "survival_predictions")
    passengers = read_table(spark, data_dir, "passengers")
    return jobs.maintain_classifier_metrics(
        predictions, passengers, PASSENGERS.key, PASSENGERS.target, output_dir
    )
