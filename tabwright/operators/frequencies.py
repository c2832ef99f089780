"""Value frequencies. Null and NaN are ignored; strings must match exactly and sort by code point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers, quote_identifier
from tabwright.functions.numeric import safe_divide
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.frames import group_columns_by_type, melt, union_all
from tabwright.operators.joins import add_group_aggregates, reindex_to_domain
from tabwright.operators.ranking import add_row_number, top_k_per_group
from tabwright.storage import materialise


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and its count ``n``. The columns must share a type, which ``value`` keeps."""
    values_df = nan_to_null(melt(df, columns)).filter("value IS NOT NULL")
    return values_df.groupBy("column_name", "value").agg(F.expr("count(*) AS n"))


def select_most_frequent(counts_df: DataFrame, top: int = 1) -> DataFrame:
    """Return the ``top`` rows per column from ``count_values`` with their ``position``; ties sort by value."""
    return top_k_per_group(counts_df, ["column_name"], [-F.col("n"), "value"], top)


def with_share_of_total(
    summary_df: DataFrame,
    count_column: str,
    by: Sequence[str] = (),
    output_column: str = "share",
) -> DataFrame:
    """Add each row's share of the ``count_column`` total within its ``by`` group, or 0 if that total is 0."""
    with_total_df = add_group_aggregates(
        summary_df, by, _sum=F.sum(quote_identifier(count_column))
    )
    return with_total_df.withColumn(
        output_column, safe_divide(count_column, "_sum")
    ).drop("_sum")


def value_counts(
    df: DataFrame, columns: Sequence[str], order: str = "count"
) -> DataFrame:
    """Return the full distribution of each column: ``value`` as a string, ``n``, ``share`` and ``position``.

    Rows are ranked by descending count, or by ascending value if ``order`` is "value".
    """
    sort_keys = {"count": [-F.col("n"), "value"], "value": ["value"]}[order]

    def compute_distribution(names: Sequence[str]) -> DataFrame:
        ranked_df = add_row_number(
            materialise(count_values(df, names), grows=True), sort_keys, ["column_name"]
        )
        return with_share_of_total(ranked_df, "n", ["column_name"]).selectExpr(
            "column_name", "CAST(value AS STRING) AS value", "n", "share", "position"
        )

    return union_all(
        compute_distribution(names)
        for names in group_columns_by_type(df, columns).values()
    )


def top_values(df: DataFrame, columns: Sequence[str], top: int = 10) -> DataFrame:
    """Return each column's ``top`` most frequent values as strings, with its ``distinct_values`` count."""

    def compute_top_values(names: Sequence[str]) -> DataFrame:
        counts_df = count_values(df, names)
        return _with_distinct_count(
            select_most_frequent(counts_df, top), counts_df, "n > 0"
        ).selectExpr(
            "column_name",
            "position",
            "CAST(value AS STRING) AS value",
            "n",
            "distinct_values",
        )

    return union_all(
        compute_top_values(names)
        for names in group_columns_by_type(df, columns).values()
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact number of ``distinct_values``."""
    distinct_counts_df = union_all(
        count_values(df, names)
        .groupBy("column_name")
        .agg(F.expr("count(*) AS distinct_values"))
        for names in group_columns_by_type(df, columns).values()
    )
    return reindex_to_domain(
        distinct_counts_df, "column_name", columns, {"distinct_values": 0}
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], key: str, limit: int | None = None
) -> DataFrame:
    """Return the distinct values of same-typed columns in order of first occurrence, up to ``limit`` per column.

    Occurrence follows ``key`` order; ``first_id`` is the smallest key among the rows with that value.
    """
    values_df = melt(
        df.selectExpr(f"{quote_identifier(key)} AS _key", *quote_identifiers(columns)),
        columns,
        ["_key"],
    )
    first_seen_df = (
        nan_to_null(values_df)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.expr("min(_key) AS first_id"))
    )
    if limit is None:
        ranked_df = add_row_number(
            materialise(first_seen_df, grows=True),
            ["first_id"],
            ["column_name"],
            size="distinct_values",
        )
    else:
        earliest_df = top_k_per_group(
            first_seen_df, ["column_name"], ["first_id"], limit
        )
        ranked_df = _with_distinct_count(
            earliest_df, first_seen_df, "first_id IS NOT NULL"
        )
    return ranked_df.selectExpr(
        "column_name",
        "CAST(position AS BIGINT) AS position",
        "value",
        "first_id",
        "distinct_values",
    )


def _with_distinct_count(
    ranked_df: DataFrame, per_value_df: DataFrame, always_true_predicate: str
) -> DataFrame:
    """Add each column's row count in ``per_value_df``, using a broadcast join with one row per column.

    ``always_true_predicate`` must reference the aggregate in ``per_value_df`` and hold for every row. It stops
    the optimiser from pruning that aggregate, so Spark reuses the shuffle from ``ranked_df`` instead of rescanning.
    """
    distinct_counts_df = per_value_df.groupBy("column_name").agg(
        F.expr(f"count_if({always_true_predicate}) AS distinct_values")
    )
    return ranked_df.join(F.broadcast(distinct_counts_df), "column_name")
