"""Equal-width bin counts for histograms, density plots and scatter plots.

Bins span the minimum to the maximum finite value, and the last bin includes the maximum. A zero-width
range is padded on both sides. One scan computes the ranges and a second computes the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers, column, quote_identifier
from tabwright.functions.numeric import finite
from tabwright.operators.frames import melt_finite
from tabwright.operators.joins import add_group_aggregates, reindex_to_domain


class BinAxis:
    """Builds expressions that bin the column ``value`` between the bound columns ``low`` and ``high``."""

    def __init__(self, value: str, bins: int, widen: float = 0.5):
        if bins < 1:
            raise ValueError(f"A histogram needs at least one bin, not {bins}")
        self.value = quote_identifier(value)
        self.bins = bins
        self.widen = widen
        self.low = f"_{value}_low"
        self.high = f"_{value}_high"

    def range(self) -> dict[str, Column]:
        """Return the aggregate expressions that compute ``low`` and ``high``."""
        padding = f"IF(min({self.value}) = max({self.value}), {self.widen!r}D, 0D)"
        return {
            self.low: F.expr(f"min({self.value}) - {padding}"),
            self.high: F.expr(f"max({self.value}) + {padding}"),
        }

    def bin(self) -> Column:
        """Return the zero-based bin index of the value."""
        scaled = f"try_divide(({self.value} - {quote_identifier(self.low)}) * {self.bins}, {self._span})"
        return F.expr(f"CAST(least(floor({scaled}), {self.bins - 1}) AS INT)")

    def edge(self, bin_index_sql: str) -> Column:
        """Return the lower edge of the bin whose index is given as a SQL expression."""
        return F.expr(
            f"{quote_identifier(self.low)} + ({bin_index_sql}) * {self._span} / {self.bins}"
        )

    @property
    def _span(self) -> str:
        return f"({quote_identifier(self.high)} - {quote_identifier(self.low)})"


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 50,
    by: Sequence[str] = (),
    shared_edges: bool = False,
) -> DataFrame:
    """Return ``bin``, ``lower_edge``, ``upper_edge`` and ``n`` for each ``by`` group that has finite values.

    Empty bins are included. Each group is binned over its own range, or over the global range if
    ``shared_edges`` is set.
    """
    axis = BinAxis("_value", bins)
    values_df = _select_finite_values(df, value, by)
    with_bounds = add_group_aggregates(
        values_df, () if shared_edges else by, **axis.range()
    )
    counts = _count_bins_per_group(with_bounds, axis, [*by, axis.low, axis.high])
    return _explode_all_bins(counts, bins).select(
        *quote_identifiers(by),
        "bin",
        axis.edge("bin").alias("lower_edge"),
        axis.edge("bin + 1").alias("upper_edge"),
        "n",
    )


def stacked_histogram(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """Return a ``histogram`` per class with shared bin edges.

    ``stack_base`` is the bin's cumulative count over the preceding classes in sort order.
    """
    stack_window = Window.partitionBy("bin").orderBy(quote_identifier(by))
    counts = histogram(df, value, bins, [by], shared_edges=True)
    return counts.withColumn("stack_base", F.sum("n").over(stack_window) - F.col("n"))


def density_by_class(
    df: DataFrame, value: str, by: str, classes: Sequence, bins: int = 30
) -> DataFrame:
    """Compute each class's ``density`` on shared bins, so that classes of different sizes can be compared.

    Every listed class gets a row for every bin; the density is null for a class with no finite values.
    If no class has any, the bins span 0 to 1.
    """
    axis = BinAxis("_value", bins, widen=1.0)
    values_df = _select_finite_values(
        df.filter(column(by).isin(list(classes))), value, [by]
    )
    low, high = values_df.agg(*axis.range().values()).first()
    if low is None:
        low, high = 0.0, 1.0
    counts = _count_bins_per_group(
        values_df.withColumns({axis.low: F.lit(low), axis.high: F.lit(high)}),
        axis,
        [by],
    )
    width = (high - low) / bins
    return _explode_all_bins(reindex_to_domain(counts, by, classes), bins).select(
        quote_identifier(by),
        "bin",
        (F.col("bin") * width + low).alias("lower_edge"),
        F.lit(width).alias("width"),
        F.try_divide("n", F.col("_size") * width).alias("density"),
    )


def scatter_grid(
    df: DataFrame, features: Sequence[str], target: str, bins: int = 50
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram of each feature against the target, omitting empty cells."""
    x = BinAxis("value", bins)
    y = BinAxis("_target", bins)
    points = melt_finite(
        df.withColumn("_target", finite(target)), features, ["_target"]
    ).dropna()
    return (
        add_group_aggregates(points, ["column_name"], **x.range(), **y.range())
        .groupBy(
            "column_name",
            x.low,
            x.high,
            y.low,
            y.high,
            x.bin().alias("x_bin"),
            y.bin().alias("y_bin"),
        )
        .agg(F.expr("count(*) AS n"))
        .select(
            F.col("column_name").alias("feature"),
            "x_bin",
            "y_bin",
            x.edge("x_bin").alias("x_lower"),
            y.edge("y_bin").alias("y_lower"),
            "n",
        )
    )


def _select_finite_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.select(*quote_identifiers(by), finite(value).alias("_value")).filter(
        "_value IS NOT NULL"
    )


def _count_bins_per_group(df: DataFrame, axis: BinAxis, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its ``_size`` and a ``_counts`` map with at most one entry per bin."""
    group_cols = quote_identifiers(by)
    return (
        df.groupBy(*group_cols, axis.bin().alias("_bin"))
        .agg(F.expr("count(*) AS _n"))
        .groupBy(*group_cols)
        .agg(
            F.expr("map_from_entries(collect_list((_bin, _n))) AS _counts"),
            F.expr("sum(_n) AS _size"),
        )
    )


def _explode_all_bins(counts: DataFrame, bins: int) -> DataFrame:
    exploded = counts.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return exploded.withColumn("n", F.expr("coalesce(try_element_at(_counts, bin), 0)"))
