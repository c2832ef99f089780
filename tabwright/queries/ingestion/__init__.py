"""Raw CSV ingestion, schema inference and validation, and data export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.cleaning import nan_to_null, with_log_target
from tabwright.operators.joins import align_by_key
from tabwright.plans.ingestion import ingest, ingest_modelling_table
from tabwright.plans.passengers import PASSENGERS, REQUIRED_COLUMNS
from tabwright.plans.rentals import RENTALS
from tabwright.queries.tables import read_table
from tabwright.sources import csv_records
from tabwright.sources.csv_files import read_csv
from tabwright.sources.outputs import OutputFolder


def ingest_passenger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw passenger files into one typed table and save the rejected records separately."""
    return ingest(
        read_table(spark, data_dir, "passenger_csv"),
        PASSENGERS,
        REQUIRED_COLUMNS,
        output_dir,
    )


def ingest_rental_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw rental files into the modelling table: ten features and rent, without target leakage columns."""
    return ingest_modelling_table(
        read_table(spark, data_dir, "rental_csv"), RENTALS, output_dir
    )


def rejected_passenger_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passenger records that ingestion would reject, grouped by file and reason."""
    lines_df = read_table(spark, data_dir, "passenger_csv")
    rejected_df = csv_records.parse_records(
        lines_df, PASSENGERS.fields, REQUIRED_COLUMNS
    ).filter("reason IS NOT NULL")
    return (
        rejected_df.groupBy("file_id", "reason")
        .count()
        .withColumnRenamed("count", "records")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each rental file's column types from all of its values."""
    return csv_records.infer_file_types(read_table(spark, data_dir, "rental_csv"))


def validate_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each passenger file's inferred column types against the declared schema."""
    expected_types = {field.csv_name: field.family for field in PASSENGERS.fields}
    return csv_records.validate_file_types(
        read_table(spark, data_dir, "passenger_csv"), expected_types
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each passenger file's header for the required columns and flag unusable files."""
    column_names = [
        field.csv_name for field in PASSENGERS.fields_named(REQUIRED_COLUMNS)
    ]
    return csv_records.match_required_columns(
        read_table(spark, data_dir, "passenger_csv"), column_names
    )


def numeric_coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the label and numeric feature values in the raw files that fail numeric parsing."""
    column_names = [
        field.csv_name
        for field in PASSENGERS.fields_named(
            [PASSENGERS.target, *PASSENGERS.features.numeric]
        )
    ]
    return csv_records.count_coercion_losses(
        read_table(spark, data_dir, "passenger_csv"), column_names
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the passengers to CSV and read them back; lossless except that NaN and NA tokens become null."""
    passengers_df = read_table(spark, data_dir, "passengers")
    output = OutputFolder.at(spark, output_dir)
    output.write_csv("passengers", passengers_df)
    # Each file is properly quoted and was written by one task, so reading one file per task loses no parallelism.
    return read_csv(
        spark, output.path("passengers"), passengers_df.schema, multi_line=True
    )


def export_and_realign_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rental features and log rents as separate datasets, then rejoin them by key."""
    modelling_df = RENTALS.modelling_table(read_table(spark, data_dir, "rentals"))
    labelled_df = nan_to_null(
        with_log_target(modelling_df, RENTALS.target, "log_rent").drop(RENTALS.target)
    )
    features_df, labels_df = OutputFolder.at(spark, output_dir).export_features(
        labelled_df, RENTALS.key, "log_rent"
    )
    return align_by_key(features_df, labels_df, RENTALS.key)
