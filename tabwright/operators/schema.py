"""What a table's columns are, and whether they are what a job expects."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from tabwright.errors import DataError, InputError
from tabwright.functions.columns import quote_identifier
from tabwright.operators.frames import create_local_df
from tabwright.operators.joins import join_lookup
from tabwright.operators.missing import count_missing_by_column

_FAMILY_BY_TYPE = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "string",
    BooleanType: "boolean",
}
_ROLE_BY_FAMILY = {
    "integer": "numeric",
    "float": "numeric",
    "string": "categorical",
    "boolean": "categorical",
}

# Whole numbers are acceptable where fractions are expected.
TYPES_COMPATIBLE_SQL = "expected_type = actual_type OR (expected_type = 'float' AND actual_type = 'integer')"


class Features(NamedTuple):
    """Feature columns by the way they are preprocessed."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


def type_family(data_type: DataType) -> str:
    """One of integer, float, string, boolean and other."""
    return next(
        (
            family
            for kind, family in _FAMILY_BY_TYPE.items()
            if isinstance(data_type, kind)
        ),
        "other",
    )


def type_role(data_type: DataType) -> str:
    """How a model can use a column of this type: numeric, categorical or unused."""
    return _ROLE_BY_FAMILY.get(type_family(data_type), "unused")


def infer_features(
    df: DataFrame, exclude: Iterable[str] = (), categorical: Iterable[str] = ()
) -> Features:
    """Choose features by type. ``categorical`` lists numbers to treat as categories, such as a class."""
    excluded, forced = set(exclude), set(categorical)
    roles = {
        field.name: "categorical" if field.name in forced else type_role(field.dataType)
        for field in df.schema
        if field.name not in excluded
    }
    return Features(
        *(
            tuple(name for name in roles if roles[name] == role)
            for role in Features._fields
        )
    )


def resolve_columns(df: DataFrame, spellings: Mapping[str, Iterable[str]]) -> DataFrame:
    """Give each standard name to the column that matches one of its spellings, ignoring case and padding.

    A name without a match is skipped; one with several matches raises ``InputError``.
    """
    names = list(df.columns)
    for standard, accepted in spellings.items():
        wanted = {spelling.strip().lower() for spelling in accepted}
        matches = [
            index
            for index, name in enumerate(df.columns)
            if name.strip().lower() in wanted
        ]
        if len(matches) > 1:
            raise InputError(
                f"Column {standard} is ambiguous: {[df.columns[index] for index in matches]}"
            )
        for index in matches:
            names[index] = standard
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` with the named columns spelled as given, or raise ``InputError`` if any is absent."""
    names = list(names)
    resolved = resolve_columns(df, {name: [name] for name in names})
    absent = [name for name in names if name not in resolved.columns]
    if absent:
        raise InputError(
            f"Required columns are absent: {absent}. The input has {df.columns}"
        )
    return resolved


def summarise_schema(
    df: DataFrame, roles: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per column with its position, type family, role and filled count, and the table's shape.

    ``roles`` overrides the role that follows from the type, for example for a key or a target.
    """
    families = Counter(type_family(field.dataType) for field in df.schema)
    rows = []
    for position, field in enumerate(df.schema, start=1):
        family = type_family(field.dataType)
        role = (roles or {}).get(field.name, type_role(field.dataType))
        rows.append(
            (field.name, position, family, role, len(df.columns), families[family])
        )
    schema = "column_name string, position int, family string, role string, column_count int, family_columns int"
    return join_lookup(
        count_missing_by_column(df),
        create_local_df(df.sparkSession, rows, schema),
        ["column_name"],
    ).select(
        "column_name",
        "position",
        "family",
        "role",
        "row_count",
        "column_count",
        "present",
        "family_columns",
    )


def dtype_counts(df: DataFrame) -> DataFrame:
    """The number of columns in each type family."""
    families = Counter(type_family(field.dataType) for field in df.schema)
    return create_local_df(
        df.sparkSession, families.items(), "family string, columns int"
    )


def validate_types(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Compare each column's type family with the expected one; an unlisted column is unknown and invalid."""
    rows = [
        (field.name, expected.get(field.name, "unknown"), type_family(field.dataType))
        for field in df.schema
    ]
    types = create_local_df(
        df.sparkSession,
        rows,
        "column_name string, expected_type string, actual_type string",
    )
    return types.withColumn("valid", F.expr(TYPES_COMPATIBLE_SQL))


def check_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One row that tells whether a model can be trained on ``df``.

    It has ``passed`` if every row has a label and no feature has a gap: a null, NaN or infinite value.
    """
    gaps = " + ".join(
        ["0", *(f"CAST({_is_missing_sql(df, name)} AS INT)" for name in features)]
    )
    return (
        df.selectExpr(
            f"{gaps} AS gaps", f"NOT {_is_missing_sql(df, label)} AS labelled"
        )
        .selectExpr(
            "count(*) AS feature_rows",
            "count_if(labelled) AS label_rows",
            "coalesce(sum(gaps), 0) AS gap_cells",
            "count_if(gaps > 0) AS gap_rows",
        )
        .withColumn("passed", F.expr("feature_rows = label_rows AND gap_cells = 0"))
    )


def require_trainable(df: DataFrame, features: Sequence[str], label: str) -> None:
    """Raise ``DataError`` unless ``check_features`` passes."""
    result = check_features(df, features, label).first()
    if result.feature_rows != result.label_rows:
        raise DataError(
            f"There are {result.feature_rows} feature rows but {result.label_rows} labels"
        )
    if result.gap_cells:
        raise DataError(
            f"{result.gap_cells} missing values are left after preprocessing"
        )


def _is_missing_sql(df: DataFrame, name: str) -> str:
    if type_family(df.schema[name].dataType) == "float":
        return f"(abs({quote_identifier(name)}) < double('Infinity')) IS NOT TRUE"
    return f"{quote_identifier(name)} IS NULL"
