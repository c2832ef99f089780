"""Category vocabularies: the sorted distinct training values of a column.

A vocabulary is a DataFrame rather than a Python list because high-cardinality columns, such as names,
can have one distinct value per row. Small vocabularies are embedded in the query plan and broadcast.
Large ones are ranked and joined on the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.concurrency import map_concurrently
from tabwright.functions.columns import column
from tabwright.operators.frames import group_columns_by_type, create_local_df
from tabwright.operators.frequencies import count_values
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_row_number, top_k
from tabwright.stages import Storable
from tabwright.storage import checkpoint, materialise


@dataclass(frozen=True)
class Vocabulary(Storable):
    """``codes`` maps each ``_value`` to a zero-based ``_code``; ``mode`` is the most frequent value."""

    codes: DataFrame
    size: int
    mode: Any


def add_category_codes(
    df: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> tuple[DataFrame, dict[str, str]]:
    """Add a code column per vocabulary (null for unseen values) and return the DataFrame and new column names."""
    encoded_df = df
    output_cols = {name: f"_code_{i}" for i, name in enumerate(vocabularies)}
    for name, vocabulary in vocabularies.items():
        join_key = (
            column(name)
            .try_cast(vocabulary.codes.schema["_value"].dataType)
            .alias("_value")
        )
        encoded_df = join_lookup(
            encoded_df.select("*", join_key),
            vocabulary.codes,
            ["_value"],
            keys=df.select(join_key),
        )
        encoded_df = encoded_df.withColumnRenamed("_code", output_cols[name]).drop(
            "_value"
        )
    return encoded_df, output_cols


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, Vocabulary]:
    """Fit a vocabulary for each column. Columns of the same type share a single scan."""
    counts_by_column = {}
    for names in group_columns_by_type(df, columns).values():
        counts_by_column.update(
            dict.fromkeys(names, materialise(count_values(df, names), grows=True))
        )

    def fit_vocabulary(name: str) -> Vocabulary:
        counts_df = (
            counts_by_column[name]
            .filter(F.col("column_name") == name)
            .select("value", "n")
        )
        if counts_by_column[name].isLocal():
            return _build_local_vocabulary(counts_df)
        counts_df = materialise(counts_df)
        return (
            _build_local_vocabulary(counts_df)
            if counts_df.isLocal()
            else _build_distributed_vocabulary(counts_df)
        )

    return dict(
        zip(columns, map_concurrently(df.sparkSession, fit_vocabulary, columns))
    )


def _build_local_vocabulary(counts_df: DataFrame) -> Vocabulary:
    rows = sorted(counts_df.collect())
    schema = (
        StructType()
        .add("_value", counts_df.schema["value"].dataType)
        .add("_code", "long")
    )
    codes_df = create_local_df(
        counts_df.sparkSession,
        [(row.value, code) for code, row in enumerate(rows)],
        schema,
    )
    return Vocabulary(
        codes_df, len(rows), max(rows, key=lambda row: row.n).value if rows else None
    )


def _build_distributed_vocabulary(counts_df: DataFrame) -> Vocabulary:
    codes_df = add_row_number(counts_df.select("value"), ["value"]).selectExpr(
        "value AS _value", "position - 1 AS _code"
    )
    return Vocabulary(
        checkpoint(codes_df),
        counts_df.count(),
        top_k(counts_df, [F.desc("n"), "value"], 1).first().value,
    )
