"""Helpers to read a stream, run it in checkpointed micro-batches, and reuse a fitted model across restarts."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.errors import InputError
from tabwright.sources.outputs import OutputFolder
from tabwright.storage import exists, touch

Fitted = TypeVar("Fitted")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream with an explicit schema."""
    if not exists(spark, path):
        raise InputError(f"The input does not exist: {path}")
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark's file source needs a directory or a glob; "{name}" is a glob that also matches a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch(batch_df, batch_id)`` for each micro-batch until all available data is processed.

    If ``trigger_interval`` is set (e.g. "1 minute"), the query runs indefinitely. After a failure Spark
    replays the last micro-batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", output.claim("progress")
    )
    query = writer.trigger(**trigger).foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def load_or_fit_model(
    output: OutputFolder, model_class: type[Fitted], fit: Callable[[], Fitted]
) -> Fitted:
    """Load the job's ``model``, fitting and saving it first unless a previous run saved it successfully."""
    marker_path = output.path("model/_SAVED")
    if not exists(output.spark, marker_path):
        output.write_model("model", fit())
        touch(output.spark, marker_path)
    return model_class.load(output.path("model"))
