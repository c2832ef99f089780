"""Helpers shared by all estimators for preparing training data and formatting predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.operators.frames import select_columns
from tabwright.operators.metrics import ACTUAL, PREDICTED
from tabwright.preprocessing import FEATURES, Preprocessor, PreprocessorModel
from tabwright.preprocessing.compact import to_sparse_vectors
from tabwright.preprocessing.encoders import HOT_INDICES
from tabwright.stages import FittedStage
from tabwright.storage import as_parquet, checkpoint

PROBABILITY = "probability"
COLUMN_PARAMS = {
    "featuresCol": FEATURES,
    "labelCol": ACTUAL,
    "predictionCol": PREDICTED,
}

ROWS_PER_TASK = 25_000

PreprocessingStages = Sequence[Estimator | Transformer]


def fit_pipeline(
    stages: PreprocessingStages, estimator: Estimator, train_df: DataFrame
) -> PipelineModel:
    """Fit the preprocessing stages and then the estimator, like a ``Pipeline`` but using ``prepare_features``."""
    remaining_stages = stages
    if getattr(estimator, "READS_COMPACT", False) and estimator.key:
        remaining_stages, train_df = precompute_features(
            stages, train_df, [estimator.key, ACTUAL]
        )
    applied_stages = stages[: len(stages) - len(remaining_stages)]
    fitted_stages = Pipeline(stages=list(remaining_stages)).fit(train_df).stages
    return PipelineModel(
        [
            *applied_stages,
            *fitted_stages,
            estimator.fit(prepare_features(estimator, fitted_stages, train_df)),
        ]
    )


def precompute_features(
    stages: PreprocessingStages, df: DataFrame, keep: Sequence[str]
) -> tuple[PreprocessingStages, DataFrame]:
    """Apply the fitted stages before a final ``Preprocessor`` once, instead of in every pass of every fit.

    Returns the remaining stages and a materialised DataFrame of their input features and the ``keep`` columns.
    For any other sequence of stages, returns ``stages`` and ``df`` unchanged.
    """
    upstream_stages = list(stages[:-1])
    if not (
        upstream_stages
        and isinstance(stages[-1], Preprocessor)
        and all(isinstance(stage, FittedStage) for stage in upstream_stages)
    ):
        return stages, df
    required_columns = dict.fromkeys([*keep, *stages[-1].features.names])
    return stages[-1:], as_parquet(
        select_columns(PipelineModel(upstream_stages).transform(df), required_columns)
    )


def prepare_features(
    consumer: Estimator | Transformer | None,
    fitted_stages: Sequence[Transformer],
    df: DataFrame,
) -> DataFrame:
    """Apply fitted preprocessing stages, producing compact features if ``consumer`` sets ``READS_COMPACT``."""
    if (
        fitted_stages
        and isinstance(fitted_stages[-1], PreprocessorModel)
        and getattr(consumer, "READS_COMPACT", False)
    ):
        return fitted_stages[-1].transform_compact(
            PipelineModel(list(fitted_stages[:-1])).transform(df)
        )
    return PipelineModel(list(fitted_stages)).transform(df)


def checkpoint_training_data(
    df: DataFrame, key: str | None = None, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, int]:
    """Checkpoint the features and target for iterative training, and return them with the row count.

    MLlib samples rows by their position within a partition. Given a unique ``key``, the data is repartitioned
    and sorted by it, with one partition per ``rows_per_task`` rows, so the same rows produce the same model
    regardless of the input partitioning or order.
    """
    row_count = count_training_rows(df)
    if key is not None:
        df = df.repartition(
            math.ceil(row_count / rows_per_task), quote_identifier(key)
        ).sortWithinPartitions(quote_identifier(key))
    return checkpoint(to_sparse_vectors(df.select(FEATURES, ACTUAL))), row_count


def count_training_rows(df: DataFrame) -> int:
    """Return the row count. Raise ``DataError`` if there are no rows or the feature vectors are incomplete."""
    require_complete_vectors(df)
    row_count = df.count()
    if row_count == 0:
        raise DataError("There are no training rows")
    return row_count


def require_both_classes(df: DataFrame) -> None:
    """Raise ``DataError`` unless the target contains both 0 and 1."""
    if not all(
        df.selectExpr(f"count_if({ACTUAL} = 0)", f"count_if({ACTUAL} = 1)").first()
    ):
        raise DataError("Both classes must occur among the training rows")


def require_complete_vectors(df: DataFrame) -> None:
    """Raise ``DataError`` if the preprocessor had to leave the one-hot features out of the vector."""
    if HOT_INDICES in df.columns:
        raise DataError(
            "There are too many one-hot features for this learner; use the ordinal encoding"
        )


def predict(model: Transformer, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score ``df`` and return the ``keep`` columns and ``predicted``.

    Classifiers also return the ``probability`` of class 1, and predict that class when it exceeds 0.5.
    """
    *preprocessing_stages, predictor = (
        model.stages if isinstance(model, PipelineModel) else [model]
    )
    features_df = prepare_features(predictor, preprocessing_stages, df)
    # Prune unused columns, because a large forest materialises its input between passes.
    required_columns = [
        name for name in features_df.columns if name in (*keep, FEATURES, HOT_INDICES)
    ]
    scored_df = predictor.transform(
        features_df.select(*quote_identifiers(required_columns))
    )
    if PROBABILITY not in scored_df.columns:
        return scored_df.select(*quote_identifiers(keep), PREDICTED)
    if isinstance(scored_df.schema[PROBABILITY].dataType, VectorUDT):
        scored_df = scored_df.withColumn(
            PROBABILITY, vector_to_array(F.col(PROBABILITY))[1]
        )
    return scored_df.selectExpr(
        *quote_identifiers(keep),
        PROBABILITY,
        f"CAST({PROBABILITY} > 0.5 AS BIGINT) AS {PREDICTED}",
    )
