"""Duplicate row detection. Missing values compare equal, and strings must match exactly.

Duplicates are counted map-side before the shuffle, so one very large group of duplicates is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.functions.numeric import percent
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.frames import select_columns
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import top_k
from tabwright.storage import checkpoint


def count_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Return one row with ``row_count``, ``duplicates`` (total minus distinct rows) and ``duplicate_pct``."""
    groups_df = (
        nan_to_null(df)
        .groupBy(*quote_identifiers(subset or df.columns))
        .agg(F.expr("count(*) AS _copies"))
    )
    totals_df = groups_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "coalesce(sum(_copies - 1), 0) AS duplicates",
    )
    return totals_df.withColumn("duplicate_pct", percent("duplicates", "row_count"))


def find_duplicate_rows(
    df: DataFrame, key: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per member of each duplicate group, comparing ``subset`` (default: all non-key columns).

    ``first_id`` is the group's smallest key, ``copies`` is its size, and ``is_repeat`` flags every member
    except the first.
    """
    compare_columns = quote_identifiers(
        subset or [name for name in df.columns if name != key]
    )
    normalised_df = nan_to_null(df)
    groups_df = (
        normalised_df.groupBy(*compare_columns)
        .agg(
            F.min(quote_identifier(key)).alias("_first"), F.expr("count(*) AS _copies")
        )
        .filter("_copies > 1")
        .select(F.struct(*compare_columns).alias("_values"), "_first", "_copies")
    )
    keyed_df = normalised_df.select(
        quote_identifier(key), F.struct(*compare_columns).alias("_values")
    )
    return join_lookup(
        keyed_df, checkpoint(groups_df), ["_values"], "inner"
    ).selectExpr(
        quote_identifier(key),
        "_first AS first_id",
        "_copies AS copies",
        f"{quote_identifier(key)} <> _first AS is_repeat",
    )


def preview_duplicates(df: DataFrame, key: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows duplicated on all non-key columns, sorted by all columns with nulls last."""
    compare_columns = quote_identifiers(name for name in df.columns if name != key)
    sort_order = [F.asc_nulls_last(name) for name in compare_columns]
    normalised_df = nan_to_null(df)
    groups_df = (
        normalised_df.groupBy(*compare_columns)
        .agg(F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    # The first rows can only come from the first groups, so at most ``limit`` groups are broadcast.
    first_groups_df = top_k(groups_df, sort_order, limit).select(
        F.struct(*compare_columns).alias("_values")
    )
    duplicates_df = normalised_df.withColumn(
        "_values", F.struct(*compare_columns)
    ).join(F.broadcast(first_groups_df), "_values", "semi")
    return select_columns(
        top_k(duplicates_df, [*sort_order, key], limit, "position"),
        ["position", *df.columns],
    )
