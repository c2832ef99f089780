"""Parquet tables with idempotent micro-batch writes."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.columns import quote_identifier
from tabwright.operators.frames import create_local_df, select_columns
from tabwright.storage import cached, exists

BATCH, DAY = "batch", "day"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({quote_identifier(timestamp_col)}) / 86400) AS INT))"
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: Sequence[datetime.date],
    batch: int | None = None,
) -> DataFrame:
    """Read the given days, optionally for a single batch, from a table partitioned by ``DAY`` and ``BATCH``.

    Only the requested partition directories are listed.
    """
    partition_paths = (
        f"{path}/{DAY}={day}" + ("" if batch is None else f"/{BATCH}={batch}")
        for day in days
    )
    existing_paths = [
        partition for partition in partition_paths if exists(spark, partition)
    ]
    full_schema = _add_partition_columns(schema)
    if not existing_paths:
        return create_local_df(spark, [], full_schema)
    return (
        spark.read.schema(full_schema).option("basePath", path).parquet(*existing_paths)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    # Rebalancing avoids many small files and splits partitions that are too large for one task.
    writer = df.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table with one row per ``key``, for a stream that may deliver exact duplicates at any time.

    Rows are deduplicated against the table itself, which avoids unbounded streaming state. Duplicates
    have the same ``time``, so each batch is compared only with the day partitions that it affects.
    """

    path: str
    schema: StructType
    key: str
    time: str

    def merge(self, df: DataFrame, batch: int) -> list[datetime.date]:
        """Insert the rows whose key no earlier batch wrote, and return the affected days.

        ``df`` must already be deduplicated.
        """
        batch_df = select_columns(df, self.schema.names).withColumns(
            {DAY: utc_day(self.time), BATCH: F.lit(batch)}
        )
        with cached(batch_df):
            days = [row[DAY] for row in batch_df.select(DAY).distinct().collect()]
            if days:
                existing_df = read_days(
                    df.sparkSession, self.path, self.schema, days
                ).filter(F.col(BATCH) < batch)
                new_df = batch_df.join(
                    select_columns(existing_df, [self.key]), self.key, "anti"
                )
                overwrite_partitions(new_df, self.path, [DAY, BATCH])
        return days

    def added_by(
        self, spark: SparkSession, batch: int, days: Sequence[datetime.date]
    ) -> DataFrame:
        """Return the rows inserted by one batch, including the ``DAY`` and ``BATCH`` partition columns."""
        return read_days(spark, self.path, self.schema, days, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows, without the partition columns."""
        return select_columns(
            read_or_empty(spark, self.path, _add_partition_columns(self.schema)),
            self.schema.names,
        )


def _add_partition_columns(schema: StructType) -> StructType:
    return StructType(list(schema)).add(DAY, "date").add(BATCH, "long")
