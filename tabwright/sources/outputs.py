"""Manage a job's output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.concurrency import map_concurrently
from tabwright.operators.frames import create_local_df, select_columns
from tabwright.sources.csv_files import write_csv, write_csv_records
from tabwright.storage import exists, new_scratch_path, touch

_MANIFEST_DIR = "_tabwright"


@dataclass(frozen=True)
class OutputFolder:
    """A directory that stores each output of a job under a fixed name.

    Rewriting an output overwrites only that output, so a rerun never mixes old and new rows. A manifest
    tracks the outputs written by this library, and nothing else in the directory is ever overwritten.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputFolder:
        """Use ``root`` as the output directory, or a new directory in shared storage if it is None."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def claim(self, name: str) -> str:
        """Register an output and return its path; raise ``FileExistsError`` if it exists but is not in the manifest."""
        marker_path = self.path(f"{_MANIFEST_DIR}/{name}")
        if exists(self.spark, self.path(name)) and not exists(self.spark, marker_path):
            raise FileExistsError(
                f"{self.path(name)} is not the result of an earlier run and will not be replaced"
            )
        touch(self.spark, marker_path)
        return self.path(name)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.claim(name), partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently with ``write_table``."""
        return map_concurrently(
            self.spark, lambda item: self.write_table(*item), tables.items()
        )

    def build_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Build and write tables concurrently. Use this when building a DataFrame itself triggers Spark jobs."""
        return map_concurrently(
            self.spark, lambda name: self.write_table(name, builders[name]()), builders
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with headers."""
        write_csv(df, self.claim(name), mode="overwrite")

    def write_csv_records(
        self, name: str, records: DataFrame, column_names: Sequence[str]
    ) -> None:
        """Write preformatted CSV records with ``column_names`` as the header."""
        write_csv_records(records, column_names, self.claim(name), mode="overwrite")

    def write_report(self, name: str, metrics: Mapping[str, Any] | DataFrame) -> None:
        """Write a text report of ``name: value`` lines from a mapping or a DataFrame with those two columns."""
        if isinstance(metrics, Mapping):
            rows = [
                (label, None if value is None else str(value))
                for label, value in metrics.items()
            ]
            metrics = create_local_df(
                self.spark, rows, "name string, value string"
            ).coalesce(1)
        line = F.expr("concat(name, ': ', coalesce(CAST(value AS STRING), 'none'))")
        metrics.select(F.translate(line, "\r\n", "  ")).write.mode("overwrite").text(
            self.claim(name)
        )

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted model and return the path to load it from."""
        model.write().overwrite().save(self.claim(name))
        return self.path(name)

    def export_features(
        self, df: DataFrame, key: str, label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Write ``features`` and ``labels`` as separate tables and return both, read back from storage.

        Both include the join key, because Spark does not guarantee the same row order in the two outputs.
        """
        features, labels = self.write_tables(
            {"features": df.drop(label), "labels": select_columns(df, [key, label])}
        )
        return features, labels
