"""Helpers for literal column names, where a dot is part of the name rather than struct field access."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL or wherever Spark parses an identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value
