"""Compact feature vectors: a flat struct with one field per input column instead of one entry per feature.

The struct holds the vector's ``width``, the leading numeric features, and each one-hot column's active feature
index, or null. Spark builds, stores and transfers these primitive fields several times faster than a vector.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEATURES = "features"
WIDTH, NUMBER, INDEX = "width", "number", "index"


def compact_vector(
    width: int, numeric_values: Iterable[Column], indices: Iterable[Column] = ()
) -> Column:
    """Build a compact vector struct. Null numeric values become 0, and ``indices`` must be in ascending order."""
    return F.struct(
        F.lit(width).alias(WIDTH),
        *(
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(f"{NUMBER}{i}")
            for i, value in enumerate(numeric_values)
        ),
        *(index.cast("int").alias(f"{INDEX}{i}") for i, index in enumerate(indices)),
    )


def is_compact(df: DataFrame) -> bool:
    """Return whether the ``FEATURES`` column is in compact form."""
    return isinstance(df.schema[FEATURES].dataType, StructType)


def compact_fields(df: DataFrame, prefix: str) -> list[Column]:
    """Return the fields of compact ``FEATURES`` whose names start with ``prefix`` (``NUMBER`` or ``INDEX``)."""
    return [
        F.col(FEATURES)[name]
        for name in df.schema[FEATURES].dataType.names
        if name.startswith(prefix)
    ]


def features_as_struct(df: DataFrame) -> Column:
    """Return compact or vector ``FEATURES`` as a plain struct that Arrow can serialize."""
    return (F.col(FEATURES) if is_compact(df) else F.unwrap_udt(FEATURES)).alias(
        FEATURES
    )


def to_sparse_vector_struct(df: DataFrame) -> Column:
    """Convert compact ``FEATURES`` to Spark's internal struct representation of a sparse vector."""
    numeric_values = compact_fields(df, NUMBER)
    hot_indices = compact_fields(df, INDEX)
    all_indices = [
        *map(F.lit, range(len(numeric_values))),
        *(F.coalesce(index, F.lit(-1)) for index in hot_indices),
    ]
    active_indices = F.array_remove(F.array(*all_indices).cast("array<int>"), -1)
    values = F.array(*numeric_values, *[F.lit(1.0)] * len(hot_indices)).cast(
        "array<double>"
    )
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.col(FEATURES)[WIDTH].alias("size"),
        active_indices.alias("indices"),
        F.slice(values, 1, F.size(active_indices)).alias("values"),
    )


def to_sparse_vectors(df: DataFrame) -> DataFrame:
    """Convert compact ``FEATURES`` to sparse vectors, leaving an existing vector column unchanged.

    ``VectorAssembler`` would add one metadata entry per feature to every query plan. Spark cannot
    cast a struct to a vector, so the conversion round-trips through JSON.
    """
    if not is_compact(df):
        return df
    vector_json = F.to_json(F.struct(to_sparse_vector_struct(df).alias("vector")))
    return df.withColumn(
        FEATURES,
        F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector,
    )
