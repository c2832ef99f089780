"""Reproducible splits, cross-validation folds and bootstrap samples of the rental and passenger datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import splits
from tabwright.plans.passengers import PASSENGERS
from tabwright.plans.rentals import RENTALS
from tabwright.queries.tables import (
    read_labelled_passengers,
    read_table,
    read_rentals_with_rent,
)


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = RENTALS.seed
) -> DataFrame:
    """Randomly split all rentals into exactly 80% training and 20% test rows."""
    return splits.split(
        read_table(spark, data_dir, "rentals").select(RENTALS.key),
        RENTALS.key,
        seed=seed,
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = PASSENGERS.seed
) -> DataFrame:
    """Randomly split the labelled passengers 80/20, preserving the class proportions exactly."""
    return splits.stratified_split(
        _load_passenger_labels(spark, data_dir),
        PASSENGERS.key,
        PASSENGERS.target,
        seed=seed,
    )


def three_way_split(
    spark: SparkSession, data_dir: str, seed: int = RENTALS.seed
) -> DataFrame:
    """Randomly split the labelled rentals into exact 80/10/10 training, validation and test sets."""
    return splits.three_way_split(
        read_rentals_with_rent(spark, data_dir).select(RENTALS.key),
        RENTALS.key,
        seed=seed,
    )


def stable_approx_split(
    spark: SparkSession, data_dir: str, seed: int = RENTALS.seed
) -> DataFrame:
    """Split all rentals roughly 80/10/10 by key hash, so assignments stay stable as the table grows."""
    return splits.hash_split(
        read_table(spark, data_dir, "rentals").select(RENTALS.key),
        RENTALS.key,
        seed=seed,
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rentals to five contiguous folds, ordered by id."""
    return splits.assign_folds(
        read_rentals_with_rent(spark, data_dir).select(RENTALS.key), RENTALS.key
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the passengers in each class to five contiguous folds, ordered by id."""
    return splits.stratified_kfold(
        _load_passenger_labels(spark, data_dir), PASSENGERS.key, PASSENGERS.target
    )


def shuffled_stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = PASSENGERS.seed
) -> DataFrame:
    """Randomly assign the passengers in each class to five equal-sized folds."""
    labels_df = _load_passenger_labels(spark, data_dir)
    return splits.stratified_kfold(
        labels_df, PASSENGERS.key, PASSENGERS.target, shuffle=True, seed=seed
    )


def bootstrap_sample(
    spark: SparkSession, data_dir: str, seed: int = RENTALS.seed
) -> DataFrame:
    """Sample 20% of the labelled rentals with replacement, as a smaller dataset for tuning."""
    rents_df = read_rentals_with_rent(spark, data_dir).select(
        RENTALS.key, RENTALS.target
    )
    return splits.bootstrap(rents_df, RENTALS.key, seed=seed)


def _load_passenger_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_passengers(spark, data_dir).select(
        PASSENGERS.key, PASSENGERS.target
    )
