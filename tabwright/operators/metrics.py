"""Model evaluation metrics, computed from a DataFrame with ``actual`` and ``predicted`` columns.

Each metric takes one aggregation regardless of the number of ``by`` groups (models, folds, splits or days).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import (
    ColumnOrName,
    quote_identifiers,
    column,
    quote_identifier,
)
from tabwright.operators.frames import select_columns, scalar
from tabwright.operators.ranking import get_extreme_row, add_row_number
from tabwright.operators.splits import FOLD, SPLIT, TEST, TRAIN
from tabwright.storage import materialise

ACTUAL = "actual"
PREDICTED = "predicted"
MODEL = "model_name"

# Maps each confusion matrix cell to its (actual, predicted) classes; 1 is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
# Maps each metric to its (numerator, denominator) SQL expressions.
CLASSIFICATION_SCORES = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
# Round to this many decimals so that means differing only by floating-point summation order tie.
TIE_ROUNDING_DIGITS = 12


class Score(NamedTuple):
    """A metric's value (None if undefined) and the number of rows it was computed from."""

    n: int
    value: float | None


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, ignoring rows with a class other than 0 or 1."""
    count_exprs = (
        f"count_if(actual = {a} AND predicted = {p}) AS {name}"
        for name, (a, p) in CONFUSION_CELLS.items()
    )
    return scored.groupBy(*quote_identifiers(by)).agg(*map(F.expr, count_exprs))


def scores_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n``, accuracy, precision, recall and F1 to ``confusion_counts`` output; undefined metrics are 0."""
    metric_exprs = (
        f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {quote_identifier(name)}"
        for name, (numerator, denominator) in CLASSIFICATION_SCORES.items()
    )
    return counts.selectExpr(
        *quote_identifiers(by),
        "tn + fp + fn + tp AS n",
        *CONFUSION_CELLS,
        *metric_exprs,
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion counts, accuracy, and the precision, recall and F1 of class 1, per group."""
    return scores_from_counts(confusion_counts(scored, by), by)


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group with ``actual``, ``predicted`` and the count ``n``, including zero counts."""
    stack_args = ", ".join(
        f"{a}L, {p}L, {name}" for name, (a, p) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scored, by).selectExpr(
        *quote_identifiers(by), f"stack(4, {stack_args}) AS (actual, predicted, n)"
    )


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` (1 - SSE / SST; null if ``actual`` is constant) per group."""
    residuals = scored.withColumn("_error", F.expr("actual - predicted")).filter(
        "_error IS NOT NULL"
    )
    return residuals.groupBy(*quote_identifiers(by)).agg(
        F.expr("count(*) AS n"),
        F.expr("sqrt(avg(_error * _error)) AS rmse"),
        F.expr("avg(abs(_error)) AS mae"),
        F.expr(
            "IF(min(actual) < max(actual), 1 - try_divide(avg(_error * _error), var_pop(actual)), NULL) AS r2"
        ),
    )


def score(scored: DataFrame, metric: str) -> Score:
    """Compute a single classification or regression metric over all rows."""
    metrics_fn = (
        classification_metrics
        if metric in CLASSIFICATION_SCORES
        else regression_metrics
    )
    return Score(*select_columns(metrics_fn(scored), ["n", metric]).first())


def select_best_model(
    metrics: DataFrame, metric: str, tiebreakers: Sequence[ColumnOrName] = (MODEL,)
) -> DataFrame:
    """Return the row with the highest ``metric``, or an empty DataFrame if it is null for every model."""
    return get_extreme_row(
        metrics, F.round(column(metric), TIE_ROUNDING_DIGITS), tiebreakers
    )


def add_gain_over_baseline(
    metrics: DataFrame,
    baseline: str = "baseline",
    metric_names: Sequence[str] = ("accuracy", "f1"),
) -> DataFrame:
    """Add ``<metric>_gain`` columns to a table with one row per model; null if there is no baseline row."""
    metrics = materialise(metrics)
    baseline_df = metrics.filter(F.col(MODEL) == baseline)
    return metrics.withColumns(
        {
            f"{name}_gain": column(name) - scalar(baseline_df, name)
            for name in metric_names
        }
    )


def rank_by_fold_score(scored: DataFrame, metric: str = "f1") -> DataFrame:
    """Rank classifiers by the unweighted mean of ``metric`` across folds, breaking ties by model name."""
    per_fold = classification_metrics(
        scored.filter(F.col(FOLD).isNotNull()), [MODEL, FOLD]
    ).filter("n > 0")
    per_model = per_fold.groupBy(MODEL).agg(
        F.expr("count(*) AS folds"),
        *(
            F.expr(f"{function}({quote_identifier(metric)}) AS {function}_{metric}")
            for function in ("mean", "min", "max")
        ),
    )
    ranked = add_row_number(
        materialise(per_model), [-F.round(f"mean_{metric}", TIE_ROUNDING_DIGITS), MODEL]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def check_overfitting(metrics: DataFrame, gap: float = 0.05) -> DataFrame:
    """Compare each model's train and test R-squared, given ``regression_metrics`` by model and split.

    ``verdict`` is "consistent" if train minus test is strictly less than ``gap``, "potential
    overfitting" otherwise, and null if either value is null.
    """
    per_model = (
        metrics.filter(F.col(SPLIT).isin(TRAIN, TEST))
        .groupBy(MODEL)
        .agg(
            *(
                F.expr(f"max(r2) FILTER (WHERE {SPLIT} = '{name}') AS {name}_r2")
                for name in (TRAIN, TEST)
            )
        )
        .withColumn("gap", F.expr("train_r2 - test_r2"))
    )
    is_consistent = F.col("gap") < gap
    return per_model.withColumn(
        "verdict",
        F.when(is_consistent, "consistent").when(
            ~is_consistent, "potential overfitting"
        ),
    )
