"""Exact ranking and top-k selection without shuffling a whole table or group into one task.

A plain window sorts each group in a single task. This module first range-partitions the rows into
ranges of similar size, using sampled boundaries. Rows are numbered within their range and offset by
the row count of the preceding ranges. The sample only affects load balancing, never the result. It is
embedded in the plan as a literal, so retried tasks see the same ranges.

Every ``order`` is a list of expressions sorted ascending with nulls first; negate a numeric expression
to sort descending.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabwright.functions.columns import ColumnOrName, quote_identifiers, column
from tabwright.storage import materialise

RANGE_ID = "_range"
RANGE_COLUMNS = (RANGE_ID, "_before", "_size", "_total")
MIN_RANGE_ROWS = 1_000
MAX_RANGE_ROWS = 5_000_000
MAX_RANGES = 16_384
RANGES_PER_TASK = 8
SAMPLES_PER_RANGE = 16
# Up to this k, Spark's window group limit keeps only k rows per group in each task before the shuffle.
MAX_WINDOW_TOP_K = 1_000


def add_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` should end with a unique column.

    If given, ``size`` names an additional column holding the group's row count.
    """
    with_ranges = assign_ranges(df, order, by)
    range_window = Window.partitionBy(RANGE_ID, *quote_identifiers(by))
    new_cols = {
        name: F.row_number().over(range_window.orderBy(*map(column, order)))
        + F.col("_before")
    }
    if size:
        new_cols[size] = F.coalesce("_total", F.count("*").over(range_window))
    return with_ranges.withColumns(new_cols).drop(*RANGE_COLUMNS)


def assign_ranges(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``RANGE_ID`` column that increases with ``by`` and ``order``, plus per-range row counts.

    ``_before`` is the group's row count in the preceding ranges. For a group that spans multiple ranges,
    ``_size`` is its row count in the current range and ``_total`` is its overall row count. Both are
    null for other groups.
    """
    sort_key = F.struct(
        *(column(expr).alias(f"k{index}") for index, expr in enumerate([*by, *order]))
    )
    json_bounds = (
        [] if df.isLocal() else _sample_boundaries(df.select(sort_key.alias("key")))
    )
    if not json_bounds:
        single_range_exprs = [
            f"0 AS {RANGE_ID}",
            "0L AS _before",
            "bigint(NULL) AS _size",
            "bigint(NULL) AS _total",
        ]
        return (df.coalesce(1) if df.isLocal() else df).selectExpr(
            "*", *single_range_exprs
        )

    key_type = df.select(sort_key).schema[0].dataType.toNullable()
    boundaries = F.from_json(F.lit(f"[{','.join(json_bounds)}]"), ArrayType(key_type))
    with_ranges = add_bucket_index(
        df, sort_key.cast(key_type), boundaries, len(json_bounds), RANGE_ID
    )

    # Only groups that cross a boundary are kept, so the broadcast has fewer than two rows per range.
    join_keys = [f"_place_{index}" for index in range(len(by) + 1)]
    group_window = Window.partitionBy(*join_keys[1:])
    offsets = (
        with_ranges.groupBy(RANGE_ID, *quote_identifiers(by))
        .count()
        .toDF(*join_keys, "_size")
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy(join_keys[0])) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter("_total > _size")
    )
    group_conditions = (
        f"{name} <=> {join_key}"
        for name, join_key in zip(quote_identifiers(by), join_keys[1:])
    )
    join_condition = F.expr(
        " AND ".join([f"{RANGE_ID} = {join_keys[0]}", *group_conditions])
    )
    return (
        with_ranges.join(F.broadcast(materialise(offsets)), join_condition, "left")
        .drop(*join_keys)
        .fillna({"_before": 0})
    )


def _sample_boundaries(keys_df: DataFrame) -> list[str]:
    """Return ascending JSON-encoded boundaries that split the ``key`` column into ranges of similar size."""
    row_count = keys_df.count()
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = max(
        num_partitions * RANGES_PER_TASK, math.ceil(row_count / MAX_RANGE_ROWS)
    )
    num_ranges = min(target_ranges, row_count // MIN_RANGE_ROWS, MAX_RANGES)
    if num_ranges <= 1:
        return []
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sample = (
        keys_df.sample(sample_size / row_count, seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
        .select(F.to_json("key"))
    )
    return [row[0] for row in sample.collect()][SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def add_bucket_index(
    df: DataFrame, key: Column, boundaries: Column, max_boundaries: int, name: str
) -> DataFrame:
    """Add column ``name`` with the number of entries in the sorted array ``boundaries`` that are <= ``key``.

    Uses a binary search with one projection per step. The array must have at most ``max_boundaries`` entries.
    """
    df = df.withColumns({"_sought": key, name: F.lit(0)})
    search_key = F.col("_sought")
    bucket_index = column(name)
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        should_advance = search_key >= F.get(boundaries, bucket_index + (step - 1))
        df = df.withColumn(
            name, bucket_index + F.when(should_advance, step).otherwise(0)
        )
    return df.drop("_sought")


def sort_rows(
    df: DataFrame, columns: Sequence[ColumnOrName], ascending: bool = True
) -> DataFrame:
    """Sort by ``columns`` with nulls last in either direction."""
    sort_cols = [column(expr) for expr in columns]
    return df.orderBy(
        *(
            expr.asc_nulls_last() if ascending else expr.desc_nulls_last()
            for expr in sort_cols
        )
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, name: str | None = None
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with row numbers in column ``name`` if given.

    Each task emits at most ``k`` rows. Here ``order`` may also contain sort orders such as ``F.desc("x")``.
    """
    sort_cols = [column(expr) for expr in order]
    top_rows = df.orderBy(*sort_cols).limit(k)
    return (
        top_rows.withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)))
        if name
        else top_rows
    )


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``, since Spark does not preserve row order."""
    return top_k(df, [key], n)


def get_extreme_row(
    df: DataFrame,
    value: ColumnOrName,
    tiebreakers: Sequence[ColumnOrName],
    largest: bool = True,
) -> DataFrame:
    """Return the row with the largest or smallest non-null ``value``, breaking ties by ``tiebreakers``."""
    value_order = column(value).desc() if largest else column(value).asc()
    return top_k(df.filter(column(value).isNotNull()), [value_order, *tiebreakers], 1)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group in ``order``, numbered from 1."""
    if not by:
        return top_k(df, order, k, name)
    if k > MAX_WINDOW_TOP_K:
        ranked = add_row_number(df, order, by, name)
    else:
        window = Window.partitionBy(*quote_identifiers(by)).orderBy(*map(column, order))
        ranked = df.withColumn(name, F.row_number().over(window))
    return ranked.filter(column(name) <= k).withColumn(name, column(name).cast("int"))
