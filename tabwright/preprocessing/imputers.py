"""Impute missing values from training statistics. Columns with no valid training values are not imputed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numeric import finite
from tabwright.operators.cleaning import fill_constant
from tabwright.operators.quantiles import column_quantiles
from tabwright.operators.summary import modes
from tabwright.stages import FittedStage, Stage


@dataclass(eq=False)
class MedianImputer(Stage):
    """Learns the exact median of each column's finite values.

    The imputed columns overwrite the originals, or are added as new columns if ``suffix`` is set.
    """

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        quantiles = column_quantiles(dataset, self.columns, [0.5])
        return MedianImputerModel(
            {name: quantiles[name].values[0] for name in self.columns}, self.suffix
        )


@dataclass(eq=False)
class MedianImputerModel(FittedStage):
    """Replaces null, NaN and infinite values with the training median."""

    medians: dict[str, float | None]
    suffix: str = ""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name + self.suffix: F.coalesce(finite(name), F.lit(median))
                for name, median in self.medians.items()
            }
        )


@dataclass(eq=False)
class ModeImputer(Stage):
    """Learns each column's most frequent value, breaking ties by the smallest value."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        return ModeImputerModel(modes(dataset, self.columns))


@dataclass(eq=False)
class ModeImputerModel(FittedStage):
    """Replaces missing values with the training mode. Empty strings are not treated as missing."""

    modes: dict[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_constant(
            dataset,
            {name: mode for name, mode in self.modes.items() if mode is not None},
        )
