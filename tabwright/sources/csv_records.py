"""Parse CSV files with inconsistent headers and malformed records from a DataFrame of raw lines.

The input has ``file_id``, ``line_no`` and ``line_text``, with one complete record per row; line 0 is a
file's header. Spark's CSV reader applies one header to all files and silently repairs malformed quoting,
so this module joins each record to the column layout of its own file instead. Records are never grouped
by file, so one large file parallelises as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier
from tabwright.functions.numeric import parse_decimal
from tabwright.operators.cleaning import cast_columns, coerce_numeric
from tabwright.operators.frames import ensure_min_partitions
from tabwright.operators.joins import join_lookup, reindex_to_domain
from tabwright.operators.schema import TYPES_COMPATIBLE_SQL
from tabwright.sources.csv_files import FAMILY_TYPES, infer_type_family, null_if_missing
from tabwright.sources.csv_syntax import split_fields
from tabwright.storage import materialise

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


class Field(NamedTuple):
    """A column definition: its output name, type family and CSV header name."""

    name: str
    family: str
    csv_name: str


def parse_records(
    lines: DataFrame,
    fields: Sequence[Field],
    required: Sequence[str],
    filled: Sequence[str] = (),
) -> DataFrame:
    """Parse records into the declared ``fields``, ignoring case and surrounding spaces in header names.

    Returns one row per record. For rejected records, ``reason`` holds the rejection reason and
    ``line_text`` holds the raw record; otherwise both are null.

    An entire file is rejected if its header is missing, has malformed quoting, contains duplicate names
    or lacks a ``required`` field. A record is rejected if it is empty, has malformed quoting, has more
    fields than its header or has a null in a ``filled`` field. Missing columns, missing-value tokens and
    unparseable or infinite numbers become null.
    """
    headers = _parse_headers(lines)
    required_names = F.lit(
        [_normalise_name(field.csv_name) for field in fields if field.name in required]
    )
    missing_names = F.array_except(required_names.cast("array<string>"), "keys")
    file_error = (
        F.when(F.col("keys").isNull(), "header is badly quoted")
        .when(
            F.expr("size(array_distinct(keys)) < size(keys)"), "header repeats a name"
        )
        .when(
            F.size(missing_names) > 0,
            F.concat(F.lit("header lacks "), F.array_join(missing_names, ", ")),
        )
    )
    positions = _header_positions([field.csv_name for field in fields])
    layouts = headers.select(
        "file_id", "width", file_error.alias("file_problem"), positions.alias("places")
    )
    records = _split_records(lines, layouts, "left").withColumn(
        "_reason",
        F.expr(
            "coalesce(file_problem, IF(width IS NULL, 'header is absent', record_problem))"
        ),
    )

    value_exprs = (
        f"{_field_value_sql(f'places[{index}]')} AS {quote_identifier(field.name)}"
        for index, field in enumerate(fields)
    )
    text_df = records.selectExpr(
        "file_id", "line_no", "line_text", "_reason", *value_exprs
    )
    typed_df = coerce_numeric(
        text_df, [field.name for field in fields if field.family == "float"]
    )
    typed_df = cast_columns(
        typed_df, {field.name: FAMILY_TYPES[field.family] for field in fields}
    )
    reason = F.coalesce(
        "_reason",
        *(
            F.when(F.isnull(quote_identifier(name)), f"record has no {name}")
            for name in filled
        ),
    )
    return typed_df.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        *(quote_identifier(field.name) for field in fields),
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Return one row per file and header ``position``, with the type inferred from the file's valid records.

    ``column_name`` is the original header name. Files with a missing, empty or malformed header are skipped.
    """
    headers = _parse_headers(lines).filter("is_usable")
    inferred_types = (
        _valid_records(lines, headers.select("file_id", "width"))
        .selectExpr("file_id", "fields", "explode(sequence(1, width)) AS position")
        .selectExpr("file_id", "position", f"{_field_value_sql('position')} AS value")
        .groupBy("file_id", "position")
        .agg(
            infer_type_family(F.col("value")).alias("inferred_type"),
            F.expr("count(*) AS records"),
            F.expr("count(value) AS present"),
        )
    )
    header_columns = headers.selectExpr("file_id", "posexplode(names)").selectExpr(
        "file_id", "pos + 1 AS position", "col AS column_name"
    )
    empty_file_defaults = {"inferred_type": "float", "records": 0, "present": 0}
    return header_columns.join(inferred_types, ["file_id", "position"], "left").fillna(
        empty_file_defaults
    )


def validate_file_types(
    lines: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Validate each file's inferred types against the expected type families, matching header names exactly."""
    family_by_name = F.map_from_arrays(
        F.lit(list(expected_types)), F.lit(list(expected_types.values()))
    )
    types_df = infer_file_types(lines).select(
        "file_id",
        "position",
        "column_name",
        F.coalesce(
            F.try_element_at(family_by_name, "column_name"), F.lit("unknown")
        ).alias("expected_type"),
        F.col("inferred_type").alias("actual_type"),
    )
    return types_df.withColumn("valid", F.expr(TYPES_COMPATIBLE_SQL))


def match_required_columns(
    lines: DataFrame, required_names: Sequence[str]
) -> DataFrame:
    """Match the required names against each file's header, ignoring case and surrounding spaces.

    Returns one row per file and required name. ``file_ok`` is true if every name matches exactly once in the file.
    """
    empty_array = F.array().cast("array<string>")
    file_headers = (
        lines.select("file_id")
        .distinct()
        .join(_parse_headers(lines), "file_id", "left")
    )
    header_keys = F.coalesce("keys", empty_array)

    def match_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("required_name"),
            (
                F.size(header_keys)
                - F.size(F.array_remove(header_keys, _normalise_name(name)))
            ).alias("matches"),
            F.nullif(F.array_position(header_keys, _normalise_name(name)), F.lit(0))
            .cast("int")
            .alias("position"),
        )

    return (
        file_headers.withColumn("found", F.array(*map(match_column, required_names)))
        .selectExpr(
            "file_id",
            "names",
            "forall(found, item -> item.matches = 1) AS file_ok",
            "inline(found)",
        )
        .selectExpr(
            "file_id",
            "required_name",
            "matches",
            "get(names, position - 1) AS matched_name",
            "position",
            "file_ok",
        )
    )


def count_coercion_losses(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the missing, parsed and unparseable numeric values in each given column across all files."""
    layouts = (
        _parse_headers(lines)
        .filter("is_usable")
        .select("file_id", "width", _header_positions(column_names).alias("places"))
    )
    stats_df = (
        _valid_records(lines, layouts)
        .select(
            "fields",
            F.explode(F.map_from_arrays(F.lit(list(column_names)), "places")).alias(
                "column_name", "place"
            ),
        )
        .filter("place > 0")
        .selectExpr("column_name", f"{_field_value_sql('place')} AS text")
        .withColumn("number", parse_decimal("text"))
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(*) - count(text) AS missing"),
            F.expr("count(number) AS parsed"),
            F.expr("count(text) - count(number) AS unreadable"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("avg(number) AS mean"),
        )
    )
    default_counts = dict.fromkeys(["records", "missing", "parsed", "unreadable"], 0)
    return reindex_to_domain(stats_df, "column_name", column_names, default_counts)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into its original ``names``, normalised ``keys`` and field count ``width``."""
    return (
        lines.filter("line_no = 0")
        .withColumn("names", split_fields(F.col("line_text")))
        .withColumn(
            "names",
            F.transform("names", lambda name: F.replace(name, F.lit('""'), F.lit('"'))),
        )
        .selectExpr(
            "file_id",
            "names",
            "transform(names, name -> lower(trim(name))) AS keys",
            "array_size(names) AS width",
            "names IS NOT NULL AND line_text <> '' AS is_usable",
        )
    )


def _split_records(lines: DataFrame, layouts: DataFrame, how: str) -> DataFrame:
    """Join each record to its file's layout, split it into ``fields`` and report any error in ``record_problem``."""
    error_sql = """CASE WHEN line_text = '' THEN 'record is empty'
                      WHEN fields IS NULL THEN 'record is badly quoted'
                      WHEN array_size(fields) > width THEN 'record has more fields than its header' END"""
    records = join_lookup(
        ensure_min_partitions(lines.filter("line_no <> 0")),
        materialise(layouts, grows=True),
        ["file_id"],
        how,
    )
    # Use explode so each record is split once; a plain column would be re-evaluated by every downstream filter.
    parsed_df = records.select(
        "*", F.explode(F.array(split_fields(F.col("line_text")))).alias("fields")
    )
    return parsed_df.withColumn("record_problem", F.expr(error_sql))


def _valid_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    return _split_records(lines, layouts, "inner").filter("record_problem IS NULL")


def _header_positions(column_names: Sequence[str]) -> Column:
    """Return the 1-based position of each name's first match in the header, or 0 if it is not found."""
    return F.array(
        *(F.array_position("keys", _normalise_name(name)) for name in column_names)
    ).cast("array<int>")


def _field_value_sql(position_sql: str) -> str:
    """Return SQL for the unescaped field at a 1-based position; null if it is absent or a missing-value token."""
    field_sql = null_if_missing(f"get(fields, {position_sql} - 1)")
    return f"""replace({field_sql}, '""', '"')"""


def _normalise_name(name: str) -> str:
    return name.strip(" ").lower()
