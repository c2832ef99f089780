"""Join the logged predictions of earlier models to the ground truth.

A log contains ``prediction_id``, the key of the scored row, and ``predicted``. An ID repeats only in
exact duplicate rows, which are deduplicated. A row rescored under a new ID is a separate prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier
from tabwright.operators.frames import select_columns
from tabwright.operators.joins import join_lookup
from tabwright.operators.metrics import ACTUAL, PREDICTED

PREDICTION_ID = "prediction_id"


def join_ground_truth(
    log_df: DataFrame,
    truth_df: DataFrame,
    key: str,
    actual: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per prediction with its ``extra_cols``, ``actual`` and ``is_known``.

    ``actual`` is an expression over ``truth_df``, in which ``key`` must be unique. A prediction with
    no matching key has a null ``actual`` and ``is_known`` set to false.
    """
    predictions = select_columns(
        log_df, [PREDICTION_ID, key, *extra_cols, PREDICTED]
    ).distinct()
    labels = truth_df.select(
        quote_identifier(key), actual.alias(ACTUAL), F.lit(True).alias("is_known")
    )
    return join_lookup(predictions, labels, [key], keys=log_df).fillna(
        {"is_known": False}
    )
