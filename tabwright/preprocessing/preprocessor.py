"""End-to-end feature preprocessing as a single pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.concurrency import run_concurrently
from tabwright.errors import DataError
from tabwright.functions.columns import quote_identifiers, column
from tabwright.operators.frames import create_local_df, select_columns
from tabwright.operators.joins import BROADCAST_BYTES
from tabwright.operators.schema import Features
from tabwright.preprocessing.compact import FEATURES, compact_vector, to_sparse_vectors
from tabwright.preprocessing.encoders import (
    HOT_INDICES,
    OneHot,
    OneHotModel,
    Ordinal,
    OrdinalModel,
)
from tabwright.preprocessing.imputers import (
    MedianImputer,
    MedianImputerModel,
    ModeImputerModel,
)
from tabwright.preprocessing.scaling import Standardizer, StandardizerModel
from tabwright.sources.csv_syntax import to_csv_field
from tabwright.stages import FittedStage, Stage

MAX_DENSE_WIDTH = 128
# Model training broadcasts one double (8 bytes) per vector element.
MAX_VECTOR_WIDTH = BROADCAST_BYTES // 8


@dataclass(eq=False)
class Preprocessor(Stage):
    """Imputes, scales and encodes features.

    Numeric features are median-imputed and optionally standardised. Categorical features are
    mode-imputed and encoded. ``encoding`` is "onehot", "onehot_drop_first" or "ordinal".
    """

    features: Features
    scale: bool = True
    encoding: str = "onehot"

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        numeric, categorical = self.features
        encoder = {
            "onehot": OneHot(categorical),
            "onehot_drop_first": OneHot(categorical, drop_first=True),
            "ordinal": Ordinal(categorical),
        }[self.encoding]

        def fit_numeric_stages() -> tuple[MedianImputerModel, StandardizerModel]:
            imputer = MedianImputer(numeric).fit(dataset)
            return imputer, Standardizer(numeric if self.scale else ()).fit(
                imputer.transform(dataset)
            )

        # Mode imputation never introduces a new category, so the encoder can be fitted before imputation.
        numeric_models, encoder_model = run_concurrently(
            dataset.sparkSession, fit_numeric_stages, lambda: encoder.fit(dataset)
        )
        return PreprocessorModel(*numeric_models, encoder_model)


@dataclass(eq=False)
class PreprocessorModel(FittedStage):
    """Model fitted by ``Preprocessor``. Numeric features are ordered before categorical features.

    ``transform`` assembles them into the ``FEATURES`` vector column, using 0 for a numeric feature with no
    training values. Above ``MAX_VECTOR_WIDTH`` features, the vector holds only the numeric features and the
    one-hot features remain as indices in ``HOT_INDICES``. Use ``feature_table`` for named feature columns.
    """

    imputer: MedianImputerModel
    scaler: StandardizerModel
    encoder: OneHotModel | OrdinalModel

    @property
    def features(self) -> Features:
        """The input columns."""
        return Features(tuple(self.imputer.medians), tuple(self.encoder.vocabularies))

    @property
    def width(self) -> int:
        """The number of features after encoding."""
        return len(self.features.numeric) + self.encoder.width

    def feature_names(self, prefixed: bool = False) -> list[str]:
        """Return the feature names in order, with a ``num__`` or ``cat__`` prefix if ``prefixed`` is set."""
        numeric_prefix, categorical_prefix = (
            ("num__", "cat__") if prefixed else ("", "")
        )
        numeric_names = [numeric_prefix + name for name in self.features.numeric]
        return numeric_names + self.encoder.feature_names(categorical_prefix)

    def feature_list(self, spark: SparkSession) -> DataFrame:
        """Return a one-hot model's ``position`` and ``feature`` names as a DataFrame, which scales to any width."""
        numeric_df = create_local_df(
            spark, enumerate(self.features.numeric), "position bigint, feature string"
        )
        if not self.encoder.width:
            return numeric_df
        offset = len(self.features.numeric)
        return numeric_df.union(
            self.encoder.feature_list().selectExpr(
                f"feature_index + {offset}", "feature_name"
            )
        )

    def require_usable(self) -> PreprocessorModel:
        """Return the model, or raise ``DataError`` if a feature had no usable training value."""
        unusable = [
            name
            for name, fill_value in (self.imputer.medians | self._modes).items()
            if fill_value is None
        ]
        if unusable:
            raise DataError(
                f"These features have no usable training values: {unusable}"
            )
        return self

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in all features, replacing the input columns."""
        return ModeImputerModel(self._modes).transform(self.imputer.transform(df))

    def fill_and_scale(self, df: DataFrame) -> DataFrame:
        """Impute and scale the features without encoding them, replacing the input columns."""
        return self.scaler.transform(self.fill(df))

    def feature_table(
        self, df: DataFrame, keep_cols: Sequence[str] = (), prefixed: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` followed by one named numeric column per feature."""
        encoded_df = self.encoder.transform(
            self.fill_and_scale(select_columns(df, [*keep_cols, *self.features.names]))
        )
        return (
            encoded_df.toDF(*keep_cols, *self.feature_names(prefixed))
            if prefixed
            else encoded_df
        )

    def feature_records(
        self, df: DataFrame, keep_cols: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return a one-hot ``feature_table`` as CSV records and a header, avoiding one Spark column per feature."""
        numeric, categorical = self.features
        leading_fields = F.concat_ws(
            ",", *(to_csv_field(column(name)) for name in (*keep_cols, *numeric))
        )
        record = F.concat(
            leading_fields, *map(self.encoder.indicator_fields, categorical)
        ).alias("record")
        return self.encoder.hot_indices(self.fill_and_scale(df)).select(record), [
            *keep_cols,
            *self.feature_names(),
        ]

    def compact_table(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return a one-hot ``feature_table`` with a fixed schema: ``<column>_feature`` names the active feature."""
        numeric, categorical = self.features
        active_names = (
            self.encoder.hot_name(name).alias(f"{name}_feature") for name in categorical
        )
        return self.encoder.hot_indices(self.fill_and_scale(df)).select(
            *quote_identifiers([*keep_cols, *numeric]), *active_names
        )

    def transform_compact(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but ``FEATURES`` uses the ``preprocessing.compact`` format if it holds all features."""
        numeric = self.features.numeric
        prepared_df = self.fill_and_scale(df)
        if isinstance(self.encoder, OrdinalModel):
            vector = compact_vector(self.width, map(column, self.features.names))
            return self.encoder.transform(prepared_df).withColumn(FEATURES, vector)
        if self.width > MAX_VECTOR_WIDTH:
            return self.transform(df)
        indices = (
            F.col(HOT_INDICES)[i] + len(numeric)
            for i in range(len(self.features.categorical))
        )
        vector = compact_vector(self.width, map(column, numeric), indices)
        return (
            self.encoder.hot_indices(prepared_df)
            .withColumn(FEATURES, vector)
            .drop(HOT_INDICES)
        )

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per input column."""
        rows = [
            (
                name,
                "numeric",
                median,
                self.scaler.means.get(name),
                self.scaler.scales.get(name),
                None,
                None,
            )
            for name, median in self.imputer.medians.items()
        ]
        for name, vocabulary in self.encoder.vocabularies.items():
            fill_value = None if vocabulary.mode is None else str(vocabulary.mode)
            rows.append(
                (name, "categorical", None, None, None, fill_value, vocabulary.size)
            )
        schema = (
            "feature string, position int, kind string, fill_number double, mean double, scale double, "
            "fill_text string, categories bigint"
        )
        return create_local_df(
            spark,
            [(name, position, *rest) for position, (name, *rest) in enumerate(rows)],
            schema,
        )

    @property
    def _modes(self) -> dict:
        return {
            name: vocabulary.mode
            for name, vocabulary in self.encoder.vocabularies.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepared_df = self.fill_and_scale(dataset)
        if isinstance(self.encoder, OrdinalModel):
            values = to_double_array(self.features.names)
            return self.encoder.transform(prepared_df).withColumn(
                FEATURES, array_to_vector(values)
            )
        if MAX_DENSE_WIDTH < self.width <= MAX_VECTOR_WIDTH:
            return to_sparse_vectors(self.transform_compact(dataset))
        encoded_df = self.encoder.hot_indices(prepared_df)
        if self.width > MAX_VECTOR_WIDTH:
            return encoded_df.withColumn(
                FEATURES, array_to_vector(to_double_array(self.features.numeric))
            )
        return encoded_df.withColumn(FEATURES, self._dense_vector()).drop(HOT_INDICES)

    def _dense_vector(self) -> Column:
        numeric, categorical = self.features
        return array_to_vector(
            F.concat(
                to_double_array(numeric), *map(self.encoder.indicators, categorical)
            )
        )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing nulls with 0."""
    values = ", ".join(f"coalesce({name}, 0D)" for name in quote_identifiers(columns))
    return F.expr(f"CAST(array({values}) AS ARRAY<DOUBLE>)")
