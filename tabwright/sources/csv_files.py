"""Read and write CSV files that share the same header. For files with differing headers, see ``csv_records``."""

from __future__ import annotations

import csv
import io
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from tabwright.errors import DataError, InputError
from tabwright.functions.columns import quote_identifiers
from tabwright.functions.numeric import parse_decimal, parse_integer
from tabwright.operators.cleaning import cast_columns
from tabwright.operators.frames import create_local_df, melt, select_columns
from tabwright.operators.joins import add_group_aggregates
from tabwright.operators.schema import require_columns
from tabwright.sources.csv_lines import read_csv_lines
from tabwright.sources.csv_syntax import (
    VALID_RECORD_PATTERN,
    count_quotes,
    split_fields,
)
from tabwright.storage import checkpoint

# Field values that are read as null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
FAMILY_TYPES: dict[str, DataType] = {
    "integer": LongType(),
    "float": DoubleType(),
    "string": StringType(),
}

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_case_sensitivity_lock = threading.Lock()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV using ``schema``, or infer the column types from all values if it is omitted.

    Missing-value tokens and values that cannot be cast to the declared type become null.
    """
    text_df = read_csv_text(spark, path, multi_line)
    if schema is None:
        return cast_columns(text_df, infer_types(text_df))
    selected_df = select_columns(require_columns(text_df, schema.names), schema.names)
    return cast_columns(selected_df, {field.name: field.dataType for field in schema})


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV as string columns, converting missing-value tokens to null.

    If any line has an odd number of quotes, ``read_csv_lines`` reassembles the records in parallel, and
    malformed quoting raises ``DataError`` with the file and line number. For files known to be correctly
    quoted, skip that work by setting ``multi_line`` to indicate whether quoted fields contain line breaks.
    When it is true, each file is read by a single task.
    """
    if (
        multi_line is None
        and not spark.read.text(path)
        .filter(count_quotes(F.col("value")) % 2 == 1)
        .isEmpty()
    ):
        raw_df = _read_multiline_records(spark, path)
    else:
        raw_df = _read_with_spark_csv(spark, path, bool(multi_line))
    return raw_df.selectExpr(
        *(
            f"{null_if_missing(name)} AS {name}"
            for name in quote_identifiers(raw_df.columns)
        )
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files, each with a header, that round-trip through ``read_csv``."""
    with _case_sensitive_names(df):
        df.write.csv(path, mode=mode, **_CSV_OPTIONS)


def write_csv_records(
    records: DataFrame,
    column_names: Sequence[str],
    path: str,
    mode: str = "errorifexists",
) -> None:
    """Write a column of preformatted CSV records with a header in each file. Supports any number of fields."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(column_names)
    header = buffer.getvalue().removesuffix("\r\n")
    record = F.col(records.columns[0])
    # The lower 33 bits of this id are the row index within a partition, and each partition is written to one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    lines = records.select(
        F.when(is_first_row, F.concat(F.lit(f"{header}\n"), record)).otherwise(record)
    )
    if records.isEmpty():
        lines = create_local_df(records.sparkSession, [(header,)], "line string")
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def infer_types(text_df: DataFrame) -> dict[str, DataType]:
    """Infer the narrowest type that fits every value in each string column."""
    families = (
        melt(text_df, text_df.columns)
        .groupBy("column_name")
        .agg(infer_type_family(F.col("value")))
        .collect()
    )
    return {name: FAMILY_TYPES[family] for name, family in families}


def infer_type_family(text: Column) -> Column:
    """Aggregate to integer if all values are non-null integers, float if all non-nulls are numeric, else string."""
    return (
        F.when(F.count(parse_integer(text)) == F.count("*"), "integer")
        .when(F.count(parse_decimal(text)) == F.count(text), "float")
        .otherwise("string")
    )


def null_if_missing(text_sql: str) -> str:
    """Return SQL that converts missing-value tokens in a string expression to null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"IF({text_sql} IN ({tokens}), NULL, {text_sql})"


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files that may contain multiline records as string columns, ordered by file and line."""
    text = F.col("line_text")
    records = checkpoint(read_csv_lines(spark, path).filter(text != ""))
    for malformed in (
        records.filter(~text.rlike(VALID_RECORD_PATTERN))
        .orderBy("file_id", "line_no")
        .take(1)
    ):
        raise DataError(
            f"Line {malformed.line_no + 1} of {malformed.file_id} is badly quoted"
        )
    fields = F.transform(
        split_fields(text), lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    parsed_df = add_group_aggregates(
        records, ["file_id"], header_line=F.min("line_no")
    ).withColumn("fields", fields)
    if (
        parsed_df.filter("line_no = header_line")
        .select(F.lower(F.to_json("fields")))
        .distinct()
        .count()
        > 1
    ):
        raise InputError(f"The files in {path} have different headers")
    column_names = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns
    data_df = parsed_df.filter("line_no > header_line").orderBy("file_id", "line_no")
    return data_df.select(
        *(F.get("fields", index).alias(name) for index, name in enumerate(column_names))
    )


def _read_with_spark_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    raw_df = spark.read.csv(path, multiLine=multi_line, **_CSV_OPTIONS)
    # Fail on mismatched headers. Spark cannot validate them if it generated a name for an unnamed column.
    if any(name == f"_c{index}" for index, name in enumerate(raw_df.columns)):
        return raw_df
    return spark.read.csv(
        path, raw_df.schema, multiLine=multi_line, enforceSchema=False, **_CSV_OPTIONS
    )


@contextmanager
def _case_sensitive_names(df: DataFrame) -> Iterator[None]:
    """Let Spark write column names that differ only in case, such as one-hot columns for 'male' and 'Male'."""
    if len({name.lower() for name in df.columns}) == len(df.columns):
        yield
        return
    conf = df.sparkSession.conf
    conf_key = "spark.sql.caseSensitive"
    with _case_sensitivity_lock:
        previous_value = conf.get(conf_key)
        conf.set(conf_key, "true")
        try:
            yield
        finally:
            conf.set(conf_key, previous_value)
