"""Schema, features and cleaning for the passenger survival classification study."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabwright.functions.text import normalize_text
from tabwright.operators.cleaning import (
    drop_missing,
    fill_constant,
    filter_binary_labels,
    non_finite_to_null,
    nan_to_null,
)
from tabwright.operators.schema import Features
from tabwright.plans.classification import FeatureEngineering
from tabwright.plans.exploration import ExplorationConfig
from tabwright.plans.study import Study
from tabwright.preprocessing import GroupSize, TokenCategory
from tabwright.sources.csv_records import Field

PASSENGERS = Study(
    fields=(
        Field("passenger_id", "integer", "PassengerId"),
        Field("survived", "integer", "Survived"),
        Field("pclass", "integer", "Pclass"),
        Field("full_name", "string", "Name"),
        Field("sex", "string", "Sex"),
        Field("age", "float", "Age"),
        Field("sibsp", "integer", "SibSp"),
        Field("parch", "integer", "Parch"),
        Field("ticket", "string", "Ticket"),
        Field("fare", "float", "Fare"),
        Field("cabin", "string", "Cabin"),
        Field("embarked", "string", "Embarked"),
    ),
    key="passenger_id",
    target="survived",
    features=Features(
        numeric=("pclass", "age", "sibsp", "parch", "fare"),
        categorical=("sex", "embarked"),
    ),
    seed=123,
)
FREE_TEXT_COLUMNS = ("full_name", "ticket", "cabin")
# Columns that every input file must contain.
REQUIRED_COLUMNS = ("survived", "pclass", "sex", "age")
EXPLORATION_CONFIG = ExplorationConfig(
    groups={"by_class": "pclass", "by_sex": "sex"}, measure="age"
)

NUMERIC_ONLY_FEATURES = Features(numeric=PASSENGERS.features.numeric)
CATEGORICAL_PCLASS_FEATURES = Features(
    numeric=("age", "sibsp", "parch", "fare"), categorical=("pclass", "sex", "embarked")
)

# Extract the title from names of the form "Family, Title. Given", normalize synonyms and group rare titles.
TITLE_STEP = TokenCategory(
    source="full_name",
    output="title",
    pattern=r",\s*([^.]+)\.",
    synonyms={"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"},
    rare=(
        "Lady",
        "Countess",
        "Capt",
        "Col",
        "Don",
        "Dr",
        "Major",
        "Rev",
        "Sir",
        "Jonkheer",
        "Dona",
    ),
)
FAMILY_SIZE_STEP = GroupSize(
    companions=("sibsp", "parch"), output="family_size", alone="is_alone"
)
FEATURE_ENGINEERING = FeatureEngineering(
    steps=(TITLE_STEP, FAMILY_SIZE_STEP),
    adds=Features(numeric=("family_size",), categorical=("title",)),
    needs=("full_name",),
)
ENGINEERING_WITH_IS_ALONE = FEATURE_ENGINEERING._replace(
    adds=Features(("family_size", "is_alone"), ("title",))
)
ENGINEERING_MISSING_RELATIVES_AS_ZERO = FEATURE_ENGINEERING._replace(
    steps=(TITLE_STEP, replace(FAMILY_SIZE_STEP, missing_as_zero=True))
)


def engineer_features(passengers_df: DataFrame) -> DataFrame:
    """Add ``title``, ``family_size`` and ``is_alone``, drop the free-text columns, and convert NaN to null."""
    return nan_to_null(
        PipelineModel(list(FEATURE_ENGINEERING.steps))
        .transform(passengers_df)
        .drop(*FREE_TEXT_COLUMNS)
    )


def clean_for_analysis(passengers_df: DataFrame) -> DataFrame:
    """Keep labelled rows that have ``pclass`` and ``sex``, drop the free-text columns, and normalize values."""
    valid_df = drop_missing(
        filter_binary_labels(passengers_df, "survived"), ["pclass", "sex"]
    ).drop(*FREE_TEXT_COLUMNS)
    normalized_df = non_finite_to_null(
        valid_df.withColumn("sex", normalize_text("sex")), ["age", "fare"]
    )
    return fill_constant(normalized_df, {"sibsp": 0, "parch": 0})
