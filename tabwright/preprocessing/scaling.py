"""Centre and scale numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.functions.columns import quote_identifiers, column
from tabwright.operators.cleaning import non_finite_to_null
from tabwright.stages import FittedStage, Stage


@dataclass(eq=False)
class Standardizer(Stage):
    """Computes the mean and population standard deviation of each column's finite values."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        if not self.columns:
            return StandardizerModel({}, {})
        agg_exprs = (
            f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))"
            for c in quote_identifiers(self.columns)
        )
        stats = non_finite_to_null(dataset, self.columns).selectExpr(*agg_exprs).first()
        means, scales = {}, {}
        for name, (mean, stddev, min_value, max_value) in zip(self.columns, stats):
            # Detect constant columns by min and max: merging partitions adds rounding error to the mean and stddev.
            means[name], scales[name] = mean, stddev
            if mean is not None and (min_value == max_value or stddev == 0):
                means[name], scales[name] = min_value, 1.0
        return StandardizerModel(means, scales)


@dataclass(eq=False)
class StandardizerModel(FittedStage):
    """Computes ``(value - mean) / scale``, or null for a column that had no training values."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (column(name) - mean) / self.scales[name]
                for name, mean in self.means.items()
            }
        )
