"""Dataset configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabwright.operators.cleaning import cast_columns, check_no_leakage, select_features
from tabwright.operators.frames import select_columns
from tabwright.operators.schema import (
    Features,
    require_columns,
    resolve_columns,
    validate_types,
)
from tabwright.sources.csv_files import FAMILY_TYPES, infer_types
from tabwright.sources.csv_records import Field
from tabwright.sources.tables import Source, open_source, read_source
from tabwright.storage import as_parquet


@dataclass(frozen=True)
class Study:
    """A dataset's declared schema and column roles.

    ``key`` is unique and increases with source row order. ``leakage`` lists columns derived
    from the target, which are rejected as features. ``seed`` is used for all random operations.
    """

    fields: tuple[Field, ...]
    key: str
    target: str
    features: Features
    leakage: tuple[str, ...] = ()
    seed: int = 42

    def __post_init__(self) -> None:
        forbidden_columns = [self.target, *self.leakage]
        csv_names = [
            field.csv_name for field in self.fields if field.name in forbidden_columns
        ]
        check_no_leakage(self.features.names, [*forbidden_columns, *csv_names])

    @property
    def schema(self) -> StructType:
        """The declared fields as a Spark schema."""
        return StructType(
            [
                StructField(field.name, FAMILY_TYPES[field.family])
                for field in self.fields
            ]
        )

    @property
    def roles(self) -> dict[str, str]:
        """The column roles that cannot be inferred from data types."""
        return {
            self.key: "identifier",
            self.target: "target",
            **dict.fromkeys(self.leakage, "leakage"),
        }

    def fields_named(self, names: Iterable[str]) -> list[Field]:
        """Return the declared fields with the given canonical column names, in the order given."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in names]

    def load(
        self,
        spark: SparkSession,
        source: Source,
        required_columns: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a source and rename its columns to their canonical names.

        Columns match by canonical or CSV name, ignoring case and surrounding whitespace. String columns are
        cast to their declared types, and undeclared CSV columns to inferred types. If the key column is
        missing, a surrogate key is generated in row order.

        Raises ``InputError`` if the source or any of ``required_columns`` (by default the target and the
        features) is missing.
        """
        df, source_format = open_source(spark, source)
        required_columns = (
            [self.target, *self.features.names]
            if required_columns is None
            else required_columns
        )
        df = require_columns(self._with_table_names(df), required_columns)

        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        column_types = {
            field.name: field.dataType
            for field in self.schema
            if field.name in string_columns
        }
        undeclared_columns = [
            name for name in string_columns if name not in column_types
        ]
        if source_format == "csv" and undeclared_columns:
            column_types |= infer_types(select_columns(df, undeclared_columns))
        df = cast_columns(df, column_types)

        # Jobs scan their input several times, so write to Parquet to keep generated keys stable and parse CSV once.
        if self.key not in df.columns:
            return as_parquet(
                df.select(F.monotonically_increasing_id().alias(self.key), "*")
            )
        return as_parquet(df) if source_format == "csv" else df

    def check_types(self, spark: SparkSession, source: Source) -> DataFrame:
        """Run ``validate_types`` on the raw source, without the casts that ``load`` applies."""
        expected_types = {field.name: field.family for field in self.fields}
        return validate_types(
            self._with_table_names(read_source(spark, source)), expected_types
        )

    def modelling_table(self, df: DataFrame) -> DataFrame:
        """Select only the key, feature and target columns."""
        return select_features(
            df, self.features.names, self.target, self.leakage, keep=[self.key]
        )

    def _with_table_names(self, df: DataFrame) -> DataFrame:
        return resolve_columns(
            df, {field.name: (field.name, field.csv_name) for field in self.fields}
        )
