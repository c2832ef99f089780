"""Model evaluation metrics and diagnostics computed from logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.numeric import finite, is_finite, log_target
from tabwright.operators import diagnostics, metrics
from tabwright.operators.metrics import MODEL, PREDICTED
from tabwright.operators.prediction_logs import PREDICTION_ID, join_ground_truth
from tabwright.operators.splits import FOLD, SPLIT, TEST, TRAIN, VALIDATION
from tabwright.plans.passengers import PASSENGERS
from tabwright.plans.rentals import RENTALS
from tabwright.queries.tables import read_labelled_passengers, read_table
from tabwright.storage import checkpoint


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each logged classifier."""
    return metrics.classification_metrics(
        _load_survival_predictions(spark, data_dir), [MODEL]
    ).filter("n > 0")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each logged classifier, including zero-count cells."""
    return metrics.confusion_matrix(
        _load_survival_predictions(spark, data_dir), [MODEL]
    )


def gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's improvement in accuracy and F1 over the baseline."""
    return metrics.add_gain_over_baseline(
        classifier_metrics(spark, data_dir).select(MODEL, "accuracy", "f1")
    )


def cross_validation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers by their mean F1 over the logged folds."""
    return metrics.rank_by_fold_score(_load_survival_predictions(spark, data_dir))


def regression_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each logged regressor and split."""
    return metrics.regression_metrics(
        _load_rent_predictions(spark, data_dir), [MODEL, SPLIT]
    )


def best_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the regressor with the highest R-squared on the validation split."""
    validation_metrics_df = metrics.regression_metrics(
        _load_rent_predictions(spark, data_dir, VALIDATION), [MODEL]
    )
    return metrics.select_best_model(validation_metrics_df, "r2").drop("mae")


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regressors that score much better on the training split than on the test split."""
    predictions_df = _load_rent_predictions(spark, data_dir, TRAIN, TEST)
    return metrics.check_overfitting(
        metrics.regression_metrics(predictions_df, [MODEL, SPLIT])
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual of each logged rent prediction; ``status`` explains any missing residual."""
    predictions_df = read_table(spark, data_dir, "rent_predictions").withColumn(
        PREDICTED, finite(PREDICTED)
    )
    status_expr = """CASE WHEN NOT is_known THEN 'no_rental'
                     WHEN actual IS NULL THEN 'no_label'
                     WHEN predicted IS NULL THEN 'no_prediction'
                     ELSE 'ok' END AS status"""
    return diagnostics.with_residuals(
        _join_actual_rents(predictions_df, data_dir, [MODEL])
    ).selectExpr(
        PREDICTION_ID,
        RENTALS.key,
        MODEL,
        status_expr,
        "actual",
        "predicted",
        "residual",
        "abs_error",
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each regressor's test residuals."""
    return diagnostics.residual_histogram(
        checkpoint(_load_rent_predictions(spark, data_dir, TEST)), [MODEL]
    )


def absolute_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each regressor's absolute test errors, with exact median and 95th percentile."""
    return diagnostics.error_stats(
        checkpoint(_load_rent_predictions(spark, data_dir, TEST)), [MODEL]
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regressor's 20 test predictions with the largest absolute error."""
    worst_df = diagnostics.worst_predictions(
        _load_rent_predictions(spark, data_dir, TEST), PREDICTION_ID, [MODEL]
    )
    return worst_df.select(
        MODEL,
        "position",
        PREDICTION_ID,
        RENTALS.key,
        "actual",
        "predicted",
        "residual",
        "abs_error",
    )


def residual_normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot data for each regressor's test residuals, including the fitted line."""
    return diagnostics.qq_table(
        checkpoint(_load_rent_predictions(spark, data_dir, TEST)),
        PREDICTION_ID,
        [MODEL],
    )


def error_by_rent_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each regressor's test predictions and errors by actual rent level."""
    return diagnostics.error_by_actual(
        checkpoint(_load_rent_predictions(spark, data_dir, TEST)), [MODEL]
    )


def _load_survival_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "survival_predictions")
    passengers_df = read_labelled_passengers(spark, data_dir)
    return join_ground_truth(
        predictions_df,
        passengers_df,
        PASSENGERS.key,
        F.col(PASSENGERS.target),
        [MODEL, FOLD],
    )


def _load_rent_predictions(
    spark: SparkSession, data_dir: str, *split_names: str
) -> DataFrame:
    """Load finite, labelled predictions from the given splits, or from all splits by default."""
    split_filter = (
        F.col(SPLIT).isin(*split_names) if split_names else F.col(SPLIT).isNotNull()
    )
    predictions_df = read_table(spark, data_dir, "rent_predictions").filter(
        split_filter & is_finite(PREDICTED)
    )
    return (
        _join_actual_rents(predictions_df, data_dir, [MODEL, SPLIT])
        .filter("actual IS NOT NULL")
        .drop("is_known")
    )


def _join_actual_rents(
    predictions_df: DataFrame, data_dir: str, keep_cols: list[str]
) -> DataFrame:
    rentals_df = read_table(predictions_df.sparkSession, data_dir, "rentals")
    return join_ground_truth(
        predictions_df, rentals_df, RENTALS.key, log_target(RENTALS.target), keep_cols
    )
