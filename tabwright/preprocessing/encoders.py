"""Ordinal and one-hot encoders for categorical columns. Strings are matched exactly and sorted by code point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifiers, column
from tabwright.operators.frames import union_all
from tabwright.preprocessing.vocabulary import (
    Vocabulary,
    fit_vocabularies,
    add_category_codes,
)
from tabwright.stages import FittedStage, Stage

HOT_INDICES = "hot_indices"


@dataclass(eq=False)
class Ordinal(Stage):
    """Ordinal encoder that learns the sorted distinct values of each column."""

    columns: Sequence[str]
    unknown: int = -1

    def _fit(self, dataset: DataFrame) -> OrdinalModel:
        return OrdinalModel(fit_vocabularies(dataset, self.columns), self.unknown)


@dataclass(eq=False)
class OrdinalModel(FittedStage):
    """Replaces each value with its zero-based index in the training vocabulary, or ``unknown`` if not found."""

    vocabularies: dict[str, Vocabulary]
    unknown: int = -1

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.vocabularies)

    def feature_names(self, prefix: str = "") -> list[str]:
        """Return the feature names, which are the input column names with ``prefix`` prepended."""
        return [prefix + name for name in self.vocabularies]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_columns = add_category_codes(dataset, self.vocabularies)
        ordinals = {
            name: F.coalesce(code_column, F.lit(self.unknown))
            for name, code_column in code_columns.items()
        }
        return encoded_df.withColumns(ordinals).drop(*code_columns.values())


@dataclass(eq=False)
class OneHot(Stage):
    """One-hot encoder with one binary feature per distinct value, optionally dropping each column's smallest value."""

    columns: Sequence[str]
    drop_first: bool = False

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        return OneHotModel(fit_vocabularies(dataset, self.columns), self.drop_first)


@dataclass(eq=False)
class OneHotModel(FittedStage):
    """Fitted one-hot encoder. Features are named ``<column>_<value>`` and indexed from 0 by column, then by value.

    Null, unseen and dropped values are encoded as all zeros. ``transform`` replaces the input columns with one
    column per feature; ``hot_indices`` and ``active_features`` are sparse and scale to any number of features.
    """

    vocabularies: dict[str, Vocabulary]
    drop_first: bool = False

    @property
    def widths(self) -> dict[str, int]:
        """The number of features per input column."""
        return {
            name: max(vocabulary.size - self.drop_first, 0)
            for name, vocabulary in self.vocabularies.items()
        }

    @property
    def offsets(self) -> dict[str, int]:
        """The index of each column's first feature."""
        return dict(zip(self.widths, accumulate(self.widths.values(), initial=0)))

    @property
    def width(self) -> int:
        """The total number of features."""
        return sum(self.widths.values())

    def feature_names(self, prefix: str = "") -> list[str]:
        """Collect the feature names in index order, for a schema or header. ``feature_list`` avoids the collect."""
        return (
            [name for _, name in sorted(self.feature_list(prefix).collect())]
            if self.width
            else []
        )

    def feature_list(self, prefix: str = "") -> DataFrame:
        """Return the ``feature_index`` and ``feature_name`` of every feature as a distributed DataFrame."""
        first_code = int(self.drop_first)
        return union_all(
            vocabulary.codes.filter(f"_code >= {first_code}").select(
                (F.col("_code") + (self.offsets[name] - first_code)).alias(
                    "feature_index"
                ),
                F.concat(
                    F.lit(f"{prefix}{name}_"), F.col("_value").cast("string")
                ).alias("feature_name"),
            )
            for name, vocabulary in self.vocabularies.items()
        )

    def hot_indices(self, df: DataFrame) -> DataFrame:
        """Add the ``HOT_INDICES`` array column, which holds each input column's active feature index, or null."""
        first_code = int(self.drop_first)
        encoded_df, code_columns = add_category_codes(df, self.vocabularies)
        positions = {
            name: F.col(code_column) - first_code
            for name, code_column in code_columns.items()
        }
        indices = (
            F.when(position >= 0, position + self.offsets[name])
            for name, position in positions.items()
        )
        return encoded_df.withColumn(
            HOT_INDICES, F.array(*indices).cast("array<bigint>")
        ).drop(*code_columns.values())

    def hot_name(self, name: str, prefix: str = "") -> Column:
        """Return the name of the column's active feature, or null. Requires the output of ``hot_indices``."""
        feature_name = F.concat(F.lit(f"{prefix}{name}_"), column(name).cast("string"))
        return F.when(F.expr(f"{self._hot_sql(name)} IS NOT NULL"), feature_name)

    def indicators(self, name: str) -> Column:
        """Return the column's features as a dense 0/1 array. Requires the output of ``hot_indices``."""
        width = self.widths[name]
        position_sql = f"CAST({self._hot_sql(name)} - {self.offsets[name]} AS INT)"
        one_hot_sql = f"concat(array_repeat(0, {position_sql}), array(1), array_repeat(0, {width - 1} - {position_sql}))"
        return F.expr(f"coalesce({one_hot_sql}, array_repeat(0, {width}))")

    def indicator_fields(self, name: str) -> Column:
        """Return the column's features as comma-prefixed CSV fields. Requires the output of ``hot_indices``."""
        width = self.widths[name]
        position_sql = f"CAST({self._hot_sql(name)} - {self.offsets[name]} AS INT)"
        one_hot_sql = f"concat(repeat(',0.0', {position_sql}), ',1.0', repeat(',0.0', {width - 1} - {position_sql}))"
        return F.expr(f"coalesce({one_hot_sql}, repeat(',0.0', {width}))")

    def indicator_rows(
        self, df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Explode to one row per input row and ``column_name``, with that column's ``indicators``."""
        indicator_structs = (
            F.struct(
                F.lit(name).alias("column_name"),
                self.indicators(name).alias("indicators"),
            )
            for name in self.vocabularies
        )
        return self.hot_indices(df).select(
            *quote_identifiers(passthrough_columns),
            F.inline(F.array(*indicator_structs)),
        )

    def active_features(
        self, df: DataFrame, passthrough_columns: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        """Explode to one row per input row and active feature, with its ``feature_index`` and ``feature_name``."""

        def build_feature_struct(name: str) -> Column:
            index = F.expr(self._hot_sql(name))
            return F.struct(
                index.alias("feature_index"),
                self.hot_name(name, prefix).alias("feature_name"),
            )

        exploded_df = self.hot_indices(df).select(
            *quote_identifiers(passthrough_columns),
            F.inline(F.array(*map(build_feature_struct, self.vocabularies))),
        )
        return exploded_df.filter("feature_index IS NOT NULL")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_names = self.feature_names()
        indicator_exprs = [
            f"CAST({self._hot_sql(name)} <=> {self.offsets[name] + position} AS DOUBLE)"
            for name, width in self.widths.items()
            for position in range(width)
        ]
        passthrough_columns = [
            name for name in dataset.columns if name not in self.vocabularies
        ]
        return (
            self.hot_indices(dataset)
            .selectExpr(*quote_identifiers(passthrough_columns), *indicator_exprs)
            .toDF(*passthrough_columns, *feature_names)
        )

    def _hot_sql(self, name: str) -> str:
        return f"{HOT_INDICES}[{list(self.vocabularies).index(name)}]"
