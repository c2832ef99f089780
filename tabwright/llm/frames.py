"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import fits_broadcast
from tabwright.storage import new_scratch_path

# Small row groups limit reader and writer buffer sizes when rows contain large binary values.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` (by default in the shared scratch directory) and read it back."""
    path = path or new_scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and flatten its fields into columns, replacing any with the same name."""
    temp_name = unique_column_name(df, "record")
    with_struct_df = df.withColumn(temp_name, struct_col)
    fields = with_struct_df.schema[temp_name].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_df``, using a null-safe anti join.

    ``excluded_df`` is read twice. Its IDs are broadcast if their measured size allows, which avoids shuffling the text.
    """
    join_key = unique_column_name(docs_df, "unwanted_id")
    ids_df = excluded_df.select(F.col("doc_id").alias(join_key)).distinct()
    right_df = F.broadcast(ids_df) if fits_broadcast(ids_df) else ids_df
    return docs_df.join(
        right_df, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and binary ``label``, selected deterministically by ID hash.

    Rows with a null ID or a label other than 0 or 1 are ignored, as are documents with conflicting labels.
    """
    valid_df = labels_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    return (
        consistent_df.select("doc_id", F.col("label").cast("int"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
