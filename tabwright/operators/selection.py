"""Exact order statistics (the k-th smallest value of a column) without sorting or shuffling rows.

The first scan builds a histogram on a signed logarithmic scale. Each subsequent scan subdivides only
the bins that contain a requested rank, until that rank is the first or last in its bin or the bin has
a single distinct value. Every scan is a map-side aggregation into a bounded number of bins, so memory
use is independent of row count and cardinality, and skew (such as one value in a third of the rows)
adds no cost. A scan narrows a bin by a factor of up to 4,096, so two to four scans are enough for
anything from thousands of rows to many billions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabwright.errors import DataError
from tabwright.functions.columns import ColumnOrName, quote_identifier
from tabwright.functions.numeric import is_finite
from tabwright.operators.frames import create_local_df

# Use 64 bins per factor of e in magnitude, and one per factor beyond e**45, which exceeds every 64-bit integer.
_MAGNITUDE_BIN_SQL = (
    "IF(abs(magnitude) < 45, floor(magnitude * 64), floor(magnitude) * 64)"
)
# The coarse bin ID (``cell``) packs column index, sign and magnitude bin, since Spark groups and joins fastest on
# a single integer key. Zero maps to the middle of its column's ID range, and magnitude bins stay within +/-65,536.
_COARSE_BINS_PER_COLUMN = 1 << 18
_COARSE_BIN_SQL = f"(column + 0.5D) * {_COARSE_BINS_PER_COLUMN} + coalesce(signum(value) * (65536 + {_MAGNITUDE_BIN_SQL}), 0)"
# Fine-bin budget per scan, divided among the bins being refined.
FINE_BINS = 65_536
MIN_FINE_BINS_EACH, MAX_FINE_BINS_EACH = 16, 4_096
MAX_BINS, MAX_STRATA = 200_000, 50

Number = int | float


class TooManyStrataError(DataError):
    """Too many strata to collect their bins on the driver; ``ranking.add_row_number`` handles any number."""


class Series(NamedTuple):
    """Identifies the finite values of one column, within one stratum if the table is stratified."""

    column: str
    stratum: Hashable = None


class _Bin(NamedTuple):
    stratum: Hashable
    cell: int
    low: Number
    high: Number
    first_rank: int
    size: int

    def value_at(self, rank: int) -> Number | None:
        """Return the value at ``rank`` if this bin's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


class OrderStatistics:
    """Look up values by rank in numeric columns; null, NaN and infinite values are skipped.

    The constructor runs the first scan and populates ``sizes`` with the value count of each non-empty
    series. ``stratum`` names a low-cardinality column, such as a class label. For high-cardinality
    groups, use ``quantiles.grouped_quantiles``.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], stratum: str | None = None
    ):
        all_integers = all(
            isinstance(df.schema[name].dataType, IntegralType) for name in columns
        )
        self._type = "bigint" if all_integers else "double"
        self._df, self._columns = df, list(columns)
        self._stratum = f"{quote_identifier(stratum) if stratum else 'CAST(NULL AS INT)'} AS stratum"
        self._same_stratum = "stratum <=> parent_stratum" if stratum else "true"

        # Each series has a bounded number of coarse bins, so only the number of strata needs a guard.
        coarse_bins_df = _count_bins(
            self._values(range(len(columns))), "stratum", "cell"
        )
        bin_rows = _collect_bins(
            coarse_bins_df.limit(MAX_BINS + 1) if stratum else coarse_bins_df
        )
        if stratum and (
            len(bin_rows) > MAX_BINS or len({row[0] for row in bin_rows}) > MAX_STRATA
        ):
            raise TooManyStrataError(
                f"Too many values in {stratum} to use them as strata"
            )
        bins_by_series = defaultdict(list)
        for stratum_value, bin_id, *bin_stats in bin_rows:
            series = Series(
                self._columns[bin_id // _COARSE_BINS_PER_COLUMN], stratum_value
            )
            bins_by_series[series].append((stratum_value, bin_id, *bin_stats))
        self._bins = {
            series: _assign_bin_ranks(bins, 0)
            for series, bins in bins_by_series.items()
        }
        self.sizes = {
            series: sum(bin_.size for bin_ in bins)
            for series, bins in self._bins.items()
        }

    def values_at(
        self, ranks: Iterable[tuple[Series, int]]
    ) -> dict[tuple[Series, int], Number]:
        """Return the value for each (series, zero-based rank) pair."""
        results = {}
        target_bins = {
            (series, rank): _find_bin_for_rank(self._bins[series], rank)
            for series, rank in ranks
        }
        while True:
            results.update(
                {
                    target: bin_.value_at(target[1])
                    for target, bin_ in target_bins.items()
                }
            )
            unresolved = {
                target: bin_
                for target, bin_ in target_bins.items()
                if results[target] is None
            }
            if not unresolved:
                return results
            fine_bins = self._cut(list(dict.fromkeys(unresolved.values())))
            target_bins = {
                target: _find_bin_for_rank(fine_bins[bin_], target[1])
                for target, bin_ in unresolved.items()
            }

    def _values(self, column_indices: Iterable[int]) -> DataFrame:
        """Unpivot the columns to one row per finite ``value``, with its ``stratum`` and coarse bin ID (``cell``)."""
        pairs = [
            f"{index}, {self._type}({quote_identifier(self._columns[index])})"
            for index in column_indices
        ]
        return (
            self._df.selectExpr(
                self._stratum,
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (column, value)",
            )
            .filter(is_finite("value"))
            .selectExpr("*", "ln(abs(double(value))) AS magnitude")
            .selectExpr("stratum", "value", f"bigint({_COARSE_BIN_SQL}) AS cell")
        )

    def _cut(self, parents: list[_Bin]) -> dict[_Bin, list[_Bin]]:
        """Subdivide each parent bin into equal-width bins in a single scan of the relevant columns."""
        values_df = self._values(
            sorted({parent.cell // _COARSE_BINS_PER_COLUMN for parent in parents})
        )
        ranges_df = create_local_df(
            self._df.sparkSession,
            [
                (index, parent.stratum, parent.cell, parent.low, parent.high)
                for index, parent in enumerate(parents)
            ],
            f"parent int, parent_stratum {dict(values_df.dtypes)['stratum']}, parent_cell bigint, "
            f"low {self._type}, high {self._type}",
        )
        join_condition = F.expr(
            f"cell = parent_cell AND {self._same_stratum} AND value >= low AND value <= high"
        )
        bins_per_parent = min(
            max(FINE_BINS // len(parents), MIN_FINE_BINS_EACH), MAX_FINE_BINS_EACH
        )
        # A bin never contains both positive and negative values, so these subtractions cannot overflow.
        fine_bin_id = F.expr(f"floor((value - low) / (high - low) * {bins_per_parent})")

        bins_by_parent = defaultdict(list)
        for index, _, *bin_stats in _collect_bins(
            _count_bins(
                values_df.join(F.broadcast(ranges_df), join_condition),
                "parent",
                fine_bin_id,
            )
        ):
            bins_by_parent[parents[index]].append(
                (parents[index].stratum, parents[index].cell, *bin_stats)
            )
        fine_bins = {
            parent: _assign_bin_ranks(bins_by_parent[parent], parent.first_rank)
            for parent in parents
        }
        if any(
            sum(bin_.size for bin_ in bins) != parent.size
            for parent, bins in fine_bins.items()
        ):
            raise DataError("The table changed between two scans; checkpoint it first")
        return fine_bins


def _count_bins(values: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the grouping keys, minimum, maximum and row count of each non-empty bin."""
    return values.groupBy(*keys).agg(
        *map(F.expr, ["min(value)", "max(value)", "count(*)"])
    )


def _collect_bins(bins: DataFrame) -> list[tuple]:
    return list(zip(*bins.toArrow().to_pydict().values()))


def _assign_bin_ranks(bin_rows: list[tuple], first_rank: int) -> list[_Bin]:
    bins = []
    for stratum, bin_id, low, high, size in sorted(bin_rows):
        bins.append(_Bin(stratum, bin_id, low, high, first_rank, size))
        first_rank += size
    return bins


def _find_bin_for_rank(bins: list[_Bin], rank: int) -> _Bin:
    return bins[bisect_right(bins, rank, key=lambda bin_: bin_.first_rank) - 1]
