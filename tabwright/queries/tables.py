"""Input tables for the queries. Explicit schemas avoid schema inference before each query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from tabwright.operators.cleaning import drop_missing, filter_binary_labels
from tabwright.plans.passengers import PASSENGERS
from tabwright.plans.rentals import RENTALS
from tabwright.sources.csv_records import LINES_SCHEMA
from tabwright.streaming.runner import stream_parquet

SCHEMAS: dict[str, StructType | str] = {
    "passengers": PASSENGERS.schema,
    "rentals": RENTALS.schema,
    "new_passengers": StructType(
        [field for field in PASSENGERS.schema if field.name != PASSENGERS.target]
        + [StructField("booked_at", TimestampType())]
    ),
    "new_rentals": StructType(
        [RENTALS.schema[name] for name in (RENTALS.key, *RENTALS.features.names)]
        + [StructField("listed_at", TimestampType())]
    ),
    "passenger_csv": LINES_SCHEMA,
    "rental_csv": LINES_SCHEMA,
    "survival_predictions": (
        "prediction_id bigint, passenger_id bigint, model_name string, fold bigint, predicted bigint, "
        "scored_at timestamp"
    ),
    "rent_predictions": (
        "prediction_id bigint, rental_id bigint, model_name string, split_name string, predicted double, "
        "scored_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers whose label is 0 or 1."""
    return filter_binary_labels(
        read_table(spark, data_dir, "passengers"), PASSENGERS.target
    )


def read_rentals_with_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rentals whose rent is neither null nor NaN."""
    return drop_missing(read_table(spark, data_dir, "rentals"), [RENTALS.target])
