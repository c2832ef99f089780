"""Joins that handle data skew in the join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tabwright.errors import DataError
from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.operators.frames import create_local_df
from tabwright.storage import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Broadcasts the lookup table if its measured size is small enough; otherwise uses ``salted_join``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, keys)


def add_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would shuffle each group into a single task, so this uses ``groupBy`` with map-side partial
    aggregation and joins the small result back. Rows with null ``by`` values also form groups.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not by:
        global_df = df.agg(*agg_exprs)
        row = global_df.first()
        return df.withColumns(
            {f.name: F.lit(row[f.name]).cast(f.dataType) for f in global_df.schema}
        )
    # Wrap the keys in a struct to make the join null-safe.
    keyed = df.withColumn("_group", F.struct(*quote_identifiers(by)))
    return join_lookup(
        keyed, materialise(keyed.groupBy("_group").agg(*agg_exprs)), ["_group"]
    ).drop("_group")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is local or fits in ``BROADCAST_BYTES``, including variable-length data."""
    if df.isLocal():
        return True
    row_bytes = " + ".join(
        _byte_size_sql(quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_BYTES


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df``, including null, across all shuffle partitions.

    Only the lookup rows for hot keys are replicated, once per salt. The salt comes from the input
    partition ID, so a retried task sends its rows to the same partitions. Hot keys are detected in one
    pass over ``df``, or over ``keys`` if given, which should have the same key columns and be cheaper
    to compute.
    """
    key_hash = f"xxhash64({', '.join(quote_identifiers(on))})"
    hashes = (df if keys is None else keys).selectExpr(f"{key_hash} AS key")
    hot_hashes = hashes.stat.freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    if not hot_hashes:
        return df.join(lookup_df, list(on), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.expr(
        f"IF({key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)}), {num_partitions}, 1)"
    )
    key_casts = {
        name: F.col(quote_identifier(name)).try_cast(df.schema[name].dataType)
        for name in on
    }
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup_df.withColumns(key_casts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def reindex_to_domain(
    summary: DataFrame,
    key: str,
    domain: Sequence[Any],
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return exactly one row per value in ``domain``; missing keys get ``fill_values`` or nulls."""
    schema = StructType().add(key, summary.schema[key].dataType)
    domain_df = create_local_df(
        summary.sparkSession, [(value,) for value in domain], schema
    )
    in_domain = summary.filter(F.col(quote_identifier(key)).isin(list(domain)))
    reindexed = domain_df.join(F.broadcast(in_domain), key, "left")
    return reindexed.fillna(dict(fill_values)) if fill_values else reindexed


def align_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two datasets, such as features and labels, one-to-one on their unique ``key``."""
    left_count = left.count()
    right_count = right.count()
    if left_count != right_count:
        raise DataError(
            f"Cannot pair {left_count} rows with {right_count} rows by {key}"
        )
    return left.join(right, key)


def _byte_size_sql(expression: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in a row: 8 bytes plus any variable-length content."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(
                f"{expression}.{quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        )
        return " + ".join(["8L", *field_sizes])
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"8L + coalesce(octet_length(CAST({expression} AS STRING)), 0)"
    return "8L"
