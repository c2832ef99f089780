"""CSV quoting rules implemented as column expressions.

A field either contains no quotes, commas or line breaks, or is fully enclosed in double quotes with
embedded quotes escaped by doubling. A record with any other field is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space on any record.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
VALID_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){QUOTED_TEXT_PATTERN}|[^",]*+)"?,'


def count_quotes(text: Column) -> Column:
    """Count the double quotes in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes but leaving embedded ones escaped; null if malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(record.rlike(VALID_RECORD_PATTERN), fields)


def to_csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if necessary. Null becomes an empty field."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
