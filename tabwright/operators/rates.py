"""Class balance and per-group target rates for a 0/1 label. Rows with a null or any other label are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.functions.columns import quote_identifiers, column, quote_identifier
from tabwright.functions.numeric import safe_divide
from tabwright.operators.cleaning import drop_missing, filter_binary_labels
from tabwright.operators.frames import select_columns, union_results
from tabwright.operators.frequencies import count_values
from tabwright.operators.joins import add_group_aggregates, reindex_to_domain
from tabwright.operators.ranking import get_extreme_row, top_k
from tabwright.storage import materialise


def class_balance(df: DataFrame, label: str, tolerance: float = 0.1) -> DataFrame:
    """Return one row each for classes 0 and 1, with ``n``, ``share``, ``negatives_per_positive`` and ``imbalanced``.

    The label is imbalanced if the two shares differ by strictly more than ``tolerance``.
    """
    quoted_label = quote_identifier(label)
    threshold = Fraction(str(tolerance))
    counts = df.selectExpr(
        f"count_if({quoted_label} = 0) AS negatives",
        f"count_if({quoted_label} = 1) AS positives",
    )
    per_class = counts.selectExpr(
        "*", "stack(2, 0L, negatives, 1L, positives) AS (class, n)"
    )
    # Compare using integer arithmetic so that a 45%/55% split is exactly at a tolerance of 0.1.
    count_diff = F.expr("abs(negatives - positives)")
    total = F.expr("negatives + positives")
    return per_class.select(
        F.col("class").alias(label),
        "n",
        safe_divide("n", total).alias("share"),
        F.try_divide("negatives", "positives").alias("negatives_per_positive"),
        (count_diff * threshold.denominator > total * threshold.numerator).alias(
            "imbalanced"
        ),
    )


def target_rate(
    df: DataFrame, label: str, by: Sequence[str], margins: bool = False
) -> DataFrame:
    """Compute ``n``, ``positives`` and ``rate`` per ``by`` group, skipping rows with a missing ``by`` value.

    With ``margins``, the same scan adds subtotals for each ``by`` column, with the other columns set to null.
    """
    group_cols = quote_identifiers(by)
    counts = (
        drop_missing(filter_binary_labels(df, label), by)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if({quote_identifier(label)} = 1) AS positives"),
        )
    )
    if margins and len(by) > 1:
        grouping_sets = [group_cols, *([name] for name in group_cols)]
        counts = counts.groupingSets(grouping_sets, *group_cols).agg(
            F.expr("sum(n) AS n"), F.expr("sum(positives) AS positives")
        )
    return counts.withColumn("rate", F.expr("positives / n"))


def target_rate_with_marginals(
    df: DataFrame, label: str, by: Sequence[str]
) -> DataFrame:
    """Return ``target_rate`` with the marginal rate for each ``by`` column added as ``<column>_rate``."""
    rates = materialise(target_rate(df, label, by))
    for name in by:
        rates = add_group_aggregates(
            rates, [name], **{f"{name}_rate": F.expr("sum(positives) / sum(n)")}
        )
    return select_columns(rates, [*by, "n", "rate", *(f"{name}_rate" for name in by)])


def pivot_target_rate(
    df: DataFrame,
    label: str,
    index_col: str,
    pivot_col: str,
    index_values: Sequence | None = None,
    pivot_values: Sequence | None = None,
    max_columns: int = 1_000,
) -> DataFrame:
    """Pivot the target rate to one row per value of ``index_col`` and one column per value of ``pivot_col``.

    Listed values appear even if absent from the data, and unlisted values are ignored. If ``pivot_values``
    is omitted, every distinct value becomes a column, most frequent first, and ``DataError`` is raised if
    there are more than ``max_columns``.
    """
    labelled = drop_missing(filter_binary_labels(df, label), [index_col, pivot_col])
    if pivot_values is None:
        top_values = top_k(
            count_values(labelled, [pivot_col]), [F.desc("n"), "value"], max_columns + 1
        )
        pivot_values = [row.value for row in top_values.collect()]
        if len(pivot_values) > max_columns:
            raise DataError(
                f"{pivot_col} has over {max_columns} values; raise max_columns or use target_rate"
            )
    rate_exprs = [
        F.avg(F.when(column(pivot_col) == value, column(label))).alias(str(value))
        for value in pivot_values
    ]
    pivoted = (
        labelled.groupBy(quote_identifier(index_col)).agg(*rate_exprs)
        if rate_exprs
        else select_columns(labelled, [index_col]).distinct()
    )
    return (
        pivoted
        if index_values is None
        else reindex_to_domain(pivoted, index_col, index_values)
    )


def find_extreme_groups(rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``target_rate`` rows with the highest and lowest rate, labelled in the ``extreme`` column.

    Ties are broken by the ``by`` columns.
    """
    extremes = {
        "highest": get_extreme_row(rates, "rate", by),
        "lowest": get_extreme_row(rates, "rate", by, largest=False),
    }
    return union_results(extremes, "extreme")
