"""Reference implementations of preprocessing and model fitting in pandas and NumPy, used to verify Spark results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabwright.operators.schema import Features


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_labelled_passengers(data_dir: str) -> pd.DataFrame:
    passengers = read(data_dir, "passengers")
    return (
        passengers[passengers.survived.isin([0, 1])]
        .set_index("passenger_id", drop=False)
        .sort_index()
    )


def read_deduplicated_passengers(
    data_dir: str, name: str = "new_passengers"
) -> pd.DataFrame:
    return (
        read(data_dir, name)
        .drop_duplicates("passenger_id")
        .set_index("passenger_id")
        .sort_index()
    )


def read_labelled_rentals(data_dir: str) -> pd.DataFrame:
    rentals = read(data_dir, "rentals")
    rentals = rentals[np.isfinite(rentals.rent) & (rentals.rent > -1)]
    return (
        rentals.assign(actual=np.log1p(rentals.rent))
        .set_index("rental_id")
        .sort_index()
    )


def preprocess(
    train: pd.DataFrame, df: pd.DataFrame, features: Features, one_hot: bool = True
) -> pd.DataFrame:
    """Impute, standardise and encode ``df`` using statistics computed on ``train``."""
    columns = {}
    for name in features.numeric:
        train_values, values = (
            frame[name].astype(float).replace([np.inf, -np.inf], np.nan)
            for frame in (train, df)
        )
        train_imputed = train_values.fillna(train_values.median())
        columns[name] = (
            values.fillna(train_values.median()) - train_imputed.mean()
        ) / (train_imputed.std(ddof=0) or 1.0)
    for name in features.categorical:
        vocabulary = sorted(train[name].dropna().unique())
        values = df[name].fillna(min(train[name].mode()))
        if one_hot:
            columns |= {
                f"{name}_{value}": (values == value).astype(float)
                for value in vocabulary
            }
        else:
            columns[name] = values.map(
                {value: code for code, value in enumerate(vocabulary)}
            ).fillna(-1)
    return pd.DataFrame(columns)


def fit_logistic_weights(x, y, c: float = 1.0) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method and return the weights, with the intercept last."""
    design = _add_intercept(x)
    labels = np.asarray(y, float)
    penalty = np.diag([1 / c] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(12):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probability - labels) + penalty @ weights
        )
    return weights


def predict_survival_probability(
    train: pd.DataFrame, df: pd.DataFrame, features: Features
) -> pd.Series:
    weights = fit_logistic_weights(preprocess(train, train, features), train.survived)
    return pd.Series(
        1 / (1 + np.exp(-_add_intercept(preprocess(train, df, features)) @ weights)),
        df.index,
    )


def fit_least_squares_weights(train: pd.DataFrame, features: Features) -> np.ndarray:
    return np.linalg.lstsq(
        _add_intercept(preprocess(train, train, features, one_hot=False)), train.actual
    )[0]


def least_squares_mse(
    train: pd.DataFrame, df: pd.DataFrame, features: Features
) -> float:
    design = _add_intercept(preprocess(train, df, features, one_hot=False))
    predicted = design @ fit_least_squares_weights(train, features)
    return float(np.mean((df.actual - predicted) ** 2))


def _add_intercept(x) -> np.ndarray:
    return np.column_stack([np.asarray(x, float), np.ones(len(x))])
