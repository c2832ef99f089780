"""Finiteness checks, safe division and strict numeric parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, column

# Spark's casts also accept strings such as '1d' or '0x1p3', so validate against these patterns first.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, and both comparisons support Parquet predicate pushdown.
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    value = column(value).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(column(numerator), column(denominator)), F.lit(0.0))


def percent(
    part: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``100 * part / total``, or 0 if the total is 0, optionally rounded half to even to ``digits`` places."""
    if digits is None:
        return safe_divide(column(part) * 100.0, total)
    # Scale before dividing so that floating-point error cannot shift an exact rounding tie.
    return F.rint(safe_divide(column(part) * (100.0 * 10**digits), total)) / 10**digits


def log_target(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)`` for a finite value greater than -1, otherwise null."""
    return F.log1p(finite(value))


def parse_decimal(text: ColumnOrName, infinities: bool = False) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces; return null if invalid.

    Only finite numbers are accepted unless ``infinities`` is set.
    """
    text = column(text)
    if infinities:
        return F.when(
            text.rlike(f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}"), text.try_cast("double")
        )
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 64-bit integer; return null if invalid or out of range."""
    text = column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal string that represents a 64-bit integer, such as ``1.0`` or ``2e3``.

    The integer check uses the digit string, so tiny fractions and large IDs are not subject to precision loss.
    """
    text = column(text)
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    trimmed_length = F.length(F.regexp_replace(digits, r"(?<!0)0++\z", ""))
    integer_length = F.length(F.regexp_extract(text, r"\A[ +-]*([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit(r"(?<=[eE])[+-]?[0-9]+")).cast("double"), F.lit(0.0)
    )
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(trimmed_length == 0, 0)
        .when(
            trimmed_length <= integer_length + exponent,
            text.try_cast("decimal(38, 0)").try_cast("bigint"),
        )
    )
