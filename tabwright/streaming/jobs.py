"""Streaming jobs. Each returns its output table once caught up, or runs indefinitely if ``trigger_interval`` is set."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import column
from tabwright.functions.numeric import finite, percent
from tabwright.models.training import predict
from tabwright.operators.cleaning import filter_binary_labels, nan_to_null
from tabwright.operators.frames import create_local_df, melt, select_columns
from tabwright.operators.joins import fits_broadcast, salted_join
from tabwright.operators.metrics import (
    ACTUAL,
    CONFUSION_CELLS,
    MODEL,
    PREDICTED,
    confusion_counts,
    scores_from_counts,
)
from tabwright.operators.prediction_logs import PREDICTION_ID
from tabwright.operators.schema import Features
from tabwright.operators.summary import summary_aggregates
from tabwright.preprocessing import PreprocessorModel
from tabwright.sources.outputs import OutputFolder
from tabwright.storage import checkpoint
from tabwright.streaming.runner import load_or_fit_model, run_batches
from tabwright.streaming.tables import (
    BATCH,
    DAY,
    DeduplicatedTable,
    read_days,
    read_or_empty,
    overwrite_partitions,
)


def maintain_profile(
    stream: DataFrame,
    features: Features,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the ``profile`` table: missing-value counts per feature, plus moments for numeric features.

    The streaming state is one row of running aggregates per feature.
    """
    spark = stream.sparkSession
    output = OutputFolder.at(stream.sparkSession, output_dir)

    def to_value_struct(name: str) -> Column:
        numeric_value = (
            finite(name) if name in features.numeric else F.lit(None).cast("double")
        )
        return F.struct(
            column(name).isNull().alias("is_missing"), numeric_value.alias("number")
        ).alias(name)

    row_count = F.count("*")
    missing_count = F.count_if("is_missing")
    count_aggs = [
        row_count.alias("row_count"),
        missing_count.alias("missing"),
        percent(missing_count, row_count).alias("missing_pct"),
    ]
    profile = (
        melt(
            nan_to_null(stream).select(*map(to_value_struct, features.names)),
            features.names,
        )
        .selectExpr("column_name AS feature", "value.*")
        .groupBy("feature")
        .agg(*count_aggs, *summary_aggregates("number"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        output.write_table("profile", batch_df.repartition(1))

    run_batches(profile, write_batch, output, trigger_interval, "complete")
    return read_or_empty(spark, output.path("profile"), profile.schema)


def append_features(
    stream: DataFrame,
    fit: Callable[[], PreprocessorModel],
    keep: Sequence[str],
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Preprocess incoming rows and append them to the ``features`` table. ``fit`` is called only on the first run."""
    spark = stream.sparkSession
    output = OutputFolder.at(stream.sparkSession, output_dir)
    preprocessor = load_or_fit_model(output, PreprocessorModel, fit)
    path = output.claim("features")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        preprocessor.feature_table(batch_df, keep).write.parquet(
            f"{path}/{BATCH}={batch_id}", mode="overwrite"
        )

    run_batches(stream, write_batch, output, trigger_interval)
    schema = preprocessor.feature_table(_empty_batch(stream), keep).schema
    return read_or_empty(spark, path, schema).drop(BATCH)


def score_stream(
    stream: DataFrame,
    fit: Callable[[], PipelineModel],
    key: str,
    time_col: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score incoming rows and merge them into the ``predictions`` table, deduplicated by ``key``.

    ``fit`` is called only on the first run, and every micro-batch is scored with the saved model.
    """
    spark = stream.sparkSession
    output = OutputFolder.at(stream.sparkSession, output_dir)
    model = load_or_fit_model(output, PipelineModel, fit)

    def score(df: DataFrame) -> DataFrame:
        return predict(model, df, [key, time_col]).distinct()

    predictions = DeduplicatedTable(
        output.claim("predictions"), score(_empty_batch(stream)).schema, key, time_col
    )
    run_batches(
        stream,
        lambda batch_df, batch_id: predictions.merge(score(batch_df), batch_id),
        output,
        trigger_interval,
    )
    return predictions.read(spark)


def maintain_classifier_metrics(
    prediction_log: DataFrame,
    ground_truth: DataFrame,
    key: str,
    label_col: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the ``metrics`` table: each classifier's scores per UTC day of the log's ``scored_at``.

    Labels from the static ``ground_truth`` are checkpointed and checked for broadcast size once. Each
    micro-batch merges its predictions into the ``labelled`` table, adds confusion counts for only the newly
    inserted rows to ``counts``, and re-aggregates the counts for the affected days.
    """
    spark = prediction_log.sparkSession
    output = OutputFolder.at(prediction_log.sparkSession, output_dir)
    labels = checkpoint(
        filter_binary_labels(ground_truth, label_col).select(
            column(key), column(label_col).alias(ACTUAL)
        )
    )
    can_broadcast_labels = fits_broadcast(labels)

    def join_labels(batch_df: DataFrame) -> DataFrame:
        valid_df = select_columns(
            filter_binary_labels(batch_df, PREDICTED),
            [PREDICTION_ID, key, MODEL, "scored_at", PREDICTED],
        )
        if can_broadcast_labels:
            return valid_df.distinct().join(F.broadcast(labels), key).drop(key)
        return salted_join(
            valid_df.distinct(), labels, [key], "inner", keys=valid_df
        ).drop(key)

    def compute_daily_scores(counts: DataFrame) -> DataFrame:
        daily_counts = counts.groupBy(MODEL, F.col(DAY).alias("scored_on")).agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
        return scores_from_counts(daily_counts, [MODEL, "scored_on"])

    empty_df = join_labels(_empty_batch(prediction_log))
    counts_path = output.claim("counts")
    metrics_path = output.claim("metrics")
    labelled_table = DeduplicatedTable(
        output.claim("labelled"), empty_df.schema, PREDICTION_ID, "scored_at"
    )
    read_counts = partial(
        read_days, spark, counts_path, confusion_counts(empty_df, [MODEL]).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = labelled_table.merge(join_labels(batch_df), batch_id)
        if affected_days:
            counts = confusion_counts(
                labelled_table.added_by(spark, batch_id, affected_days),
                [MODEL, DAY, BATCH],
            )
            overwrite_partitions(counts, counts_path, [DAY, BATCH])
            overwrite_partitions(
                compute_daily_scores(read_counts(affected_days)),
                metrics_path,
                ["scored_on"],
            )

    run_batches(prediction_log, write_batch, output, trigger_interval)
    schema = compute_daily_scores(read_counts([])).schema
    return select_columns(read_or_empty(spark, metrics_path, schema), schema.names)


def _empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, used to derive output schemas."""
    return create_local_df(stream.sparkSession, [], stream.schema)
