"""Read CSV files into the DataFrame of raw lines that ``csv_records`` parses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.operators.joins import join_lookup, add_group_aggregates
from tabwright.operators.ranking import add_row_number
from tabwright.sources.csv_syntax import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    count_quotes,
)
from tabwright.storage import checkpoint, exists

_ENDS_INSIDE_QUOTES = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_STARTS_INSIDE_QUOTES = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'
_STAYS_INSIDE_QUOTES = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record: ``file_id`` (file path), ``line_no`` (0-based first line) and ``line_text``.

    Files are split across tasks like plain text, and quoted fields spanning any number of lines are
    reassembled. If no later line closes an opening quote to form a valid record, only the line with that
    quote is malformed; the rest of the file is still read normally.
    """
    if not exists(spark, path):
        raise InputError(f"The input does not exist: {path}")
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    numbered_lines = add_row_number(
        checkpoint(raw_lines), ["block", "place"], ["file_id"]
    )
    lines = checkpoint(
        numbered_lines.selectExpr("file_id", "position - 1 AS line_no", "line_text")
    )

    tagged_lines = join_lookup(
        lines, _find_multiline_records(lines), ["file_id", "line_no"]
    )
    multiline_records = (
        tagged_lines.filter("first_line IS NOT NULL")
        .groupBy("file_id", "first_line")
        .agg(
            F.expr(
                r"array_join(array_sort(collect_list((line_no, line_text))).line_text, '\n')"
            )
        )
    )
    records = (
        tagged_lines.filter("first_line IS NULL")
        .drop("first_line")
        .union(multiline_records)
    )
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    A multiline record runs from one line with an odd number of quotes to the next, provided that every
    line in between is valid inside a quoted field. Lines that are not are also numbered as boundaries,
    which prevents the lines on either side from being paired.
    """
    text = F.col("line_text")
    boundaries = lines.filter(
        (count_quotes(text) % 2 == 1) | ~text.rlike(_STAYS_INSIDE_QUOTES)
    ).select(
        "file_id",
        "line_no",
        text.rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        text.rlike(_STARTS_INSIDE_QUOTES).alias("closes"),
    )
    boundaries = checkpoint(add_row_number(boundaries, ["line_no"], ["file_id"]))
    starts = boundaries.filter("opens").selectExpr(
        "file_id", "position", "line_no AS first_line"
    )
    ends = boundaries.filter("closes").selectExpr(
        "file_id", "position - 1 AS position", "line_no AS last_line"
    )
    spans = starts.join(ends, ["file_id", "position"])
    # A line that closes one record cannot open the next, so keep every other span in each run of adjacent spans.
    numbered_spans = add_row_number(
        checkpoint(spans), ["position"], ["file_id"], "span"
    )
    chained_spans = numbered_spans.withColumn("chain", F.expr("position - span"))
    spans = add_group_aggregates(
        chained_spans, ["file_id", "chain"], head=F.min("position")
    ).filter("(position - head) % 2 = 0")
    return checkpoint(
        spans.selectExpr(
            "file_id",
            "explode(sequence(first_line, last_line)) AS line_no",
            "first_line",
        )
    )
