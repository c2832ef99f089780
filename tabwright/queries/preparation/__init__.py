"""Feature engineering, imputation, scaling, encoding and data preparation jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.custom import apply_scalar_udf
from tabwright.operators.frames import select_columns
from tabwright.operators.schema import Features, infer_features
from tabwright.plans.passengers import (
    CATEGORICAL_PCLASS_FEATURES,
    FAMILY_SIZE_STEP,
    NUMERIC_ONLY_FEATURES,
    PASSENGERS,
    TITLE_STEP,
    engineer_features,
)
from tabwright.plans.rentals import RENTALS
from tabwright.preprocessing import (
    MedianImputer,
    ModeImputer,
    Preprocessor,
    PreprocessorModel,
    Standardizer,
)
from tabwright.queries.tables import read_table
from tabwright.sources.outputs import OutputFolder


def engineer_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's title, family size and is-alone flag, and drop the free-text columns."""
    return engineer_features(read_table(spark, data_dir, "passengers"))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in new rentals with the training medians."""
    imputer = MedianImputer(RENTALS.features.numeric).fit(
        read_table(spark, data_dir, "rentals")
    )
    return imputer.transform(read_table(spark, data_dir, "new_rentals")).select(
        RENTALS.key, *RENTALS.features.numeric
    )


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in new rentals with the training modes."""
    columns = RENTALS.features.categorical
    imputer = ModeImputer(columns).fit(read_table(spark, data_dir, "rentals"))
    return imputer.transform(read_table(spark, data_dir, "new_rentals")).select(
        RENTALS.key, *columns
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the numeric features of new passengers using the training statistics."""
    preprocessor = Preprocessor(NUMERIC_ONLY_FEATURES).fit(
        read_table(spark, data_dir, "passengers")
    )
    return preprocessor.feature_table(
        _load_new_passengers(spark, data_dir, NUMERIC_ONLY_FEATURES), [PASSENGERS.key]
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the class, sex and port of new passengers, with and without dropping the first category."""
    features = Features(categorical=CATEGORICAL_PCLASS_FEATURES.categorical)
    preprocessor = Preprocessor(features).fit(read_table(spark, data_dir, "passengers"))
    imputed_df = preprocessor.fill(_load_new_passengers(spark, data_dir, features))
    encoded_df = preprocessor.encoder.indicator_rows(imputed_df, [PASSENGERS.key])
    return encoded_df.withColumn(
        "indicators_drop_first", F.expr("slice(indicators, 2, size(indicators))")
    )


def wide_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all string columns of new passengers, including names; the sparse width grows with the data."""
    passengers_df = read_table(spark, data_dir, "passengers")
    features = Features(categorical=infer_features(passengers_df).categorical)
    preprocessor = Preprocessor(features).fit(passengers_df)
    imputed_df = preprocessor.fill(_load_new_passengers(spark, data_dir, features))
    active_features_df = preprocessor.encoder.active_features(
        imputed_df, [PASSENGERS.key], prefix="cat__"
    )
    return active_features_df.withColumn(
        "width", F.lit(preprocessor.width).cast("bigint")
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categories of new rentals as their index in the training vocabulary, or -1 if unseen."""
    features = Features(categorical=RENTALS.features.categorical)
    preprocessor = Preprocessor(features, encoding="ordinal").fit(
        read_table(spark, data_dir, "rentals")
    )
    return preprocessor.feature_table(
        read_table(spark, data_dir, "new_rentals"), [RENTALS.key]
    )


def _load_new_passengers(
    spark: SparkSession, data_dir: str, features: Features
) -> DataFrame:
    """Load and deduplicate new passengers, since a record may be delivered more than once."""
    return (
        read_table(spark, data_dir, "new_passengers")
        .select(PASSENGERS.key, *features.names)
        .distinct()
    )
