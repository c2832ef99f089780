"""Tests for CSV reading and writing. All records are synthetic, and some are intentionally malformed."""

import csv
import itertools
import math

import pytest
from pyspark.sql.types import StructType

from tabwright.errors import DataError, InputError
from tabwright.sources.csv_files import MISSING_TOKENS, read_csv, write_csv
from tabwright.sources.csv_lines import read_csv_lines
from tabwright.sources.csv_records import LINES_SCHEMA, Field, parse_records
from tabwright.sources.tables import read_source, detect_source_kind
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    "".join(parts)
    for parts in itertools.product(
        ['"', ",", "\\", "\n", "\r", " ", "#", "é"], repeat=3
    )
]
FIELDS = [
    Field("id", "integer", "Id"),
    Field("text", "string", "Some.Text"),
    Field("x", "float", "X"),
]


def parse_accepted_and_rejected(lines_df):
    records_df = parse_records(lines_df, FIELDS, required=["id"])
    return records_df.filter("reason IS NULL").drop(
        "reason", "line_text"
    ), records_df.filter("reason IS NOT NULL")


def test_round_trip_preserves_values(spark, table, tmp_path):
    numbers = itertools.cycle(
        [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    )
    texts = [*EDGE_CASE_TEXTS, "\0a\0", "﻿a", "\t", "x" * 200_000, None]
    df = table(
        "`a text` string, `a.number` double, id bigint",
        zip(texts, numbers, itertools.count(2**62)),
    )
    write_csv(df, str(tmp_path / "out"))
    assert set(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == set(
        df.collect()
    )


def test_writes_column_names_that_differ_only_in_case(spark, table, tmp_path):
    write_csv(
        table("a int, b int", [(1, 0)]).toDF("sex_male", "sex_Male").coalesce(1),
        str(tmp_path / "out"),
    )
    assert (
        next((tmp_path / "out").glob("*.csv")).read_text() == "sex_male,sex_Male\n1,0\n"
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_schema_inference_treats_missing_tokens_as_null(spark, tmp_path):
    lines = [
        f'{i},"X, Mr. ""Y"", Z",{token},{token}'
        for i, token in enumerate(MISSING_TOKENS)
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["id,name,b.c,nothing", *lines, "99,1d,2,"])
    )
    df = read_source(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("b.c", "double"),
        ("nothing", "double"),
    ]
    expected = [(i, 'X, Mr. "Y", Z', None, None) for i in range(len(MISSING_TOKENS))]
    assert_same_rows(df, [*expected, (99, "1d", 2.0, None)])


def test_file_without_multiline_records_is_split_into_partitions(
    spark, settings, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "id,text\n" + "".join(f'{i},"a, b"\n' for i in range(5_000))
    )
    settings("spark.sql.files.maxPartitionBytes", "10000")
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert df.count() == 5_000


def test_handles_unnamed_columns_bom_and_crlf(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'\xef\xbb\xbfid,,text\r\n1,0,"a"\r\n')
    assert read_csv(spark, str(tmp_path / "in.csv")).select("id", "text").collect() == [
        (1, "a")
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,fare\n1,2\n")
    (tmp_path / "b.csv").write_text("fare,age\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path))


def test_requires_schema_columns_in_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text(" ID ,other\n1.0,x\n")
    assert read_csv(
        spark, str(tmp_path / "in.csv"), StructType.fromDDL("id bigint")
    ).collect() == [(1,)]
    with pytest.raises(InputError, match="age"):
        read_csv(
            spark, str(tmp_path / "in.csv"), StructType.fromDDL("id bigint, age double")
        )


def test_every_record_is_accepted_or_rejected_with_a_reason(table):
    lines_by_file = {
        1: [
            ' x ,"ID",some.text,extra',
            '.5,1.0,"a,""b""\nc\\"',
            "1d,2.5,NA",
            "inf",
            "",
            '1,"2',
            "1,2,3,4,5",
        ],
        2: ["Id,id ", "1,1"],
        3: ["X", "1"],
        4: ['"Id', "1"],
        5: [None, "1"],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]
    accepted_df, rejected_df = parse_accepted_and_rejected(table(LINES_SCHEMA, rows))
    assert_same_rows(
        accepted_df,
        [
            (1, 1, 1, 'a,"b"\nc\\', 0.5),
            (1, 2, None, None, None),
            (1, 3, None, None, None),
        ],
    )
    assert_same_rows(
        rejected_df.select("file_id", "line_no", "reason"),
        [
            (1, 4, "record is empty"),
            (1, 5, "record is badly quoted"),
            (1, 6, "record has more fields than its header"),
            (2, 1, "header repeats a name"),
            (3, 1, "header lacks id"),
            (4, 1, "header is badly quoted"),
            (5, 1, "header is absent"),
        ],
    )


def test_parses_records_across_partition_boundaries(spark, settings, tmp_path):
    texts = EDGE_CASE_TEXTS * 5
    for filename, line_ending in [("unix.csv", "\n"), ("windows.csv", "\r\n")]:
        with open(tmp_path / filename, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(
                file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows(
                [
                    ("Id", "Some.Text", "X"),
                    *((i, text, 1) for i, text in enumerate(texts)),
                ]
            )
    settings("spark.sql.files.maxPartitionBytes", "5000")
    accepted_df, rejected_df = parse_accepted_and_rejected(
        read_csv_lines(spark, str(tmp_path))
    )
    assert rejected_df.collect() == []
    assert_same_rows(accepted_df.select("id", "text"), [*enumerate(texts)] * 2)


def test_unclosed_quote_rejects_only_the_affected_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text('Id,Some.Text\n1,"cut\n2,whole\n3,"two\nlines"\n')
    accepted_df, rejected_df = parse_accepted_and_rejected(
        read_csv_lines(spark, str(tmp_path))
    )
    assert_same_rows(
        accepted_df.select("line_no", "text"), [(2, "whole"), (3, "two\nlines")]
    )
    assert_same_rows(
        rejected_df.select("line_text", "reason"),
        [('1,"cut', "record is badly quoted")],
    )


def test_long_multiline_record_is_parsed_as_one_record(spark, tmp_path):
    multiline_text = "\n".join(f"{i},x" for i in range(1_100))
    (tmp_path / "in.csv").write_text(
        f'Id,Some.Text,X\n1,"{multiline_text}","2\n"\n2,short\n'
    )
    accepted_df, _ = parse_accepted_and_rejected(read_csv_lines(spark, str(tmp_path)))
    assert_same_rows(
        accepted_df.select("id", "text"), [(1, multiline_text), (2, "short")]
    )


def test_quoted_record_between_unmatched_quotes_is_accepted(spark, tmp_path):
    (tmp_path / "in.csv").write_text('Id,Some.Text\n1,"cut\n2,"whole"\n3,cut"\n')
    accepted_df, rejected_df = parse_accepted_and_rejected(
        read_csv_lines(spark, str(tmp_path))
    )
    assert ([row.id for row in accepted_df.collect()], rejected_df.count()) == ([2], 2)


def test_unmatched_quote_raises_with_file_and_line_number(spark, tmp_path):
    lines = [f'{i},"open' if i == 10 else f"{i},plain" for i in range(1_000)]
    (tmp_path / "in.csv").write_text("\n".join(["id,text", *lines]))
    with pytest.raises(DataError, match=r"Line 12 of \S+/in.csv is badly quoted"):
        read_source(spark, str(tmp_path))


def test_multiline_file_is_split_into_partitions_and_preserves_order(
    spark, settings, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "id,text\n" + "".join(f'{i},"a\nb"\n' for i in range(5_000))
    )
    settings("spark.sql.files.maxPartitionBytes", "10000")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        read_csv(spark, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert [row[:2] for row in rows] == [(i, "a\nb") for i in range(5_000)]
    assert len({row.task for row in rows}) > 4
    (tmp_path / "other.csv").write_text("text,id\na,1\n")
    with pytest.raises(InputError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_detects_parquet_in_deeply_nested_partitions(spark, table, tmp_path):
    df = table("a int, b int, c int, d int, e int, x int", [(1, 2, 3, 4, 5, 6)])
    df.write.parquet(str(tmp_path / "deep"), partitionBy=list("abcde"))
    assert detect_source_kind(spark, str(tmp_path / "deep")) == "parquet"
