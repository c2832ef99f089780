"""Helpers for creating small local DataFrames, unpivoting to long format and unioning results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.functions.numeric import finite


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. It is a local relation, so the optimiser knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with the ``id_columns``, ``column_name`` and ``value``.

    In long format, one grouped aggregation handles any number of columns in a single scan.
    """
    return df.unpivot(
        quote_identifiers(id_columns),
        quote_identifiers(columns),
        "column_name",
        "value",
    )


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns like ``melt``, casting ``value`` to double and non-finite values to null."""
    cast_exprs = [
        f"CAST({name} AS DOUBLE) AS {name}" for name in quote_identifiers(columns)
    ]
    return melt(
        df.selectExpr(*quote_identifiers(id_columns), *cast_exprs), columns, id_columns
    ).withColumn("value", finite("value"))


def group_columns_by_type(
    df: DataFrame, columns: Iterable[str]
) -> dict[DataType, list[str]]:
    """Group column names by data type, so that each group can be melted without a lossy cast."""
    groups = defaultdict(list)
    for name in columns:
        groups[df.schema[name].dataType].append(name)
    return dict(groups)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*quote_identifiers(columns))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive row-wise work. Only small inputs are shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_results(dfs_by_name: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union named result DataFrames, prepending a ``name_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(name_column), "*")
        for name, df in dfs_by_name.items()
    )


def scalar(df: DataFrame, name: str) -> Column:
    """Return a column of a DataFrame with at most one row as a scalar subquery; null if it is empty."""
    return df.selectExpr(quote_identifier(name)).scalar()
