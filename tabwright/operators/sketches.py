"""Single-pass approximate statistics using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers
from tabwright.operators.cleaning import nan_to_null
from tabwright.operators.frames import melt, melt_finite
from tabwright.operators.joins import reindex_to_domain

# Per-partition sketches are first merged into this many shards, so no single task has to merge them all.
MERGE_SHARDS = 256


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per column with the exact finite value count ``n`` and an estimate of each named quantile.

    The rank error of an estimate is at most ``rank_error * n``. Each input shard is summarised by
    evenly spaced quantiles, which are then weighted by shard size.
    """
    num_steps = math.ceil(2 / rank_error)
    probabilities_sql = ", ".join(
        f"{step / num_steps}D" for step in range(num_steps + 1)
    )
    shard_quantiles = F.percentile_approx(
        "value", F.expr(f"array({probabilities_sql})"), 2 * num_steps
    )
    estimates = F.percentile(
        "value", [float(p) for p in quantiles.values()], F.col("size")
    )
    estimates_df = (
        melt_finite(df, columns)
        .groupBy("column_name", _shard())
        .agg(F.expr("count(value) AS size"), shard_quantiles.alias("spaced"))
        .selectExpr("column_name", "size", "explode(spaced) AS value")
        .groupBy("column_name")
        .agg(
            F.expr(f"sum(size) DIV {num_steps + 1} AS n"), estimates.alias("estimates")
        )
        .selectExpr(
            "column_name",
            "n",
            *(
                f"estimates[{i}] AS {name}"
                for i, name in enumerate(quote_identifiers(quantiles))
            ),
        )
    )
    return reindex_to_domain(estimates_df, "column_name", columns, {"n": 0})


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, precision: int = 14
) -> DataFrame:
    """Return each column's exact non-missing count (``present``) and approximate distinct count (``estimate``).

    The HyperLogLog sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    columns = df.columns if columns is None else columns
    # Hash the values first so the same sketch type works for every column type.
    partial_aggs = (
        f"named_struct('present', count({name}), "
        f"'sketch', hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {int(precision)})) AS {name}"
        for name in quote_identifiers(columns)
    )
    grouped_by_shard = nan_to_null(df).withColumn("_shard", _shard()).groupBy("_shard")
    estimates_df = (
        melt(grouped_by_shard.agg(*map(F.expr, partial_aggs)), columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(value.present) AS present"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(value.sketch)), sum(value.present)) AS estimate"
            ),
        )
    )
    return reindex_to_domain(
        estimates_df, "column_name", columns, {"present": 0, "estimate": 0}
    )


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.002,
    max_error: float = 0.001,
) -> DataFrame:
    """Return the frequent values (heavy hitters) of string columns with approximate counts (``estimate``).

    Includes every value whose frequency among the column's non-null (``present``) values exceeds
    ``min_support``, and none below ``min_support - max_error``. The error in each count is less than
    ``max_error * present``.
    """
    # A frequent-items sketch tracking t items has an error below 3.5 / t of the total count.
    max_items_tracked = math.ceil(3.5 / (max_error / 2))
    top_k = math.ceil(1 / (min_support - max_error))
    return (
        melt(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", _shard())
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS present"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(present) AS present"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "present",
        )
        .filter(F.col("estimate") > F.col("present") * (min_support - max_error / 2))
    )


def _shard() -> Column:
    return F.spark_partition_id() % MERGE_SHARDS
