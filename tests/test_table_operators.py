"""Tests for profiling operator options and edge cases not covered by the built-in queries."""

import math

import pytest
from pyspark.sql.types import IntegerType, StringType

from tabwright.errors import DataError, InputError, LeakageError
from tabwright.operators import (
    cleaning,
    duplicates,
    frequencies,
    histograms,
    missing,
    outliers,
    rates,
    schema,
    summary,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def mixed(table):
    rows = [
        (1, 1.0, "b", True),
        (2, 2.0, "a", True),
        (3, 3.0, "b", False),
        (4, 10.0, "a", True),
        (5, math.nan, "c", True),
    ]
    return table("id int, `a.b` double, `c d` string, flag boolean", rows)


def test_require_columns_ignores_case_and_surrounding_whitespace(table):
    df = table("` survived ` int, `b.c` int", [(1, 2)])
    assert schema.require_columns(df, ["Survived", "B.C"]).columns == [
        "Survived",
        "B.C",
    ]
    with pytest.raises(InputError, match="absent"):
        schema.require_columns(df, ["Age"])
    with pytest.raises(InputError, match="ambiguous"):
        schema.require_columns(df.toDF("age", "Age "), ["Age"])


def test_feature_inference_and_type_validation(mixed):
    assert schema.infer_features(mixed, exclude=["id"]) == (("a.b",), ("c d", "flag"))
    assert schema.infer_features(mixed, categorical=["id"]) == (
        ("a.b",),
        ("id", "c d", "flag"),
    )
    assert dict(schema.dtype_counts(mixed).collect()) == {
        "integer": 1,
        "float": 1,
        "string": 1,
        "boolean": 1,
    }
    checks_df = schema.validate_types(
        mixed, {"id": "float", "a.b": "integer", "c d": "string", "absent": "string"}
    )
    assert {row.column_name: row.valid for row in checks_df.collect()} == {
        "id": True,
        "a.b": False,
        "c d": True,
        "flag": False,
    }


def test_require_trainable_rejects_missing_features_and_labels(mixed):
    schema.require_trainable(mixed, ["c d"], "id")
    with pytest.raises(DataError, match="1 missing values"):
        schema.require_trainable(mixed, ["a.b"], "id")
    with pytest.raises(DataError, match="5 feature rows but 4 labels"):
        schema.require_trainable(mixed, ["id"], "a.b")


def test_select_features_rejects_leakage_and_target_columns(mixed):
    assert cleaning.select_features(
        mixed, ["c d"], "flag", ["a.b"], keep=["id"]
    ).columns == ["id", "c d", "flag"]
    for feature in (" A.B", "flag"):
        with pytest.raises(LeakageError):
            cleaning.select_features(mixed, [feature], "flag", ["a.b"])


def test_type_conversion_and_missing_value_handling(table, mixed):
    strings_df = table("`x.y` string", [("x",), (" 1.5 ",), ("1d",), ("inf",)])
    assert_same_rows(
        cleaning.coerce_numeric(strings_df, ["x.y"]),
        [(None,), (1.5,), (None,), (None,)],
    )
    cast_df = cleaning.cast_columns(
        mixed, {"a.b": IntegerType(), "flag": IntegerType(), "id": StringType()}
    )
    assert sorted(cast_df.collect())[3:] == [("4", 10, "a", 1), ("5", None, "c", 1)]
    assert max(cleaning.fill_constant(mixed, {"a.b": 0}).collect()) == (
        5,
        0.0,
        "c",
        True,
    )
    assert cleaning.drop_missing(mixed, ["a.b"]).count() == 4


def test_only_missing_excludes_complete_columns(mixed):
    assert missing.missing_report(mixed, only_missing=True).collect() == [
        ("a.b", 1, 1, 20.0, 20.0, 5.0)
    ]
    assert missing.summarise_missing_cells(mixed).collect() == [(5, 20, 1, 5.0)]
    assert_same_rows(
        missing.missing_matrix(mixed, "id", only_missing=True),
        [(1, 0), (2, 0), (3, 0), (4, 0), (5, 1)],
    )


def test_duplicate_detection_treats_null_and_nan_as_equal(table):
    df = table(
        "id int, x double", [(1, None), (2, math.nan), (3, 0.0), (4, -0.0), (5, 1.0)]
    )
    assert duplicates.count_duplicates(df, ["x"]).collect() == [(5, 2, 40.0)]
    assert_same_rows(
        duplicates.find_duplicate_rows(df, "id"),
        [(1, 1, 2, False), (2, 1, 2, True), (3, 3, 2, False), (4, 3, 2, True)],
    )
    assert [
        row.id
        for row in sorted(duplicates.preview_duplicates(df, "id", limit=3).collect())
    ] == [3, 4, 1]


def test_frequency_statistics_use_native_type_ordering(mixed):
    df = frequencies.value_counts(mixed, ["a.b", "flag"], order="value").select(
        "column_name", "position", "value"
    )
    assert [row.value for row in sorted(df.collect())] == [
        "1.0",
        "2.0",
        "3.0",
        "10.0",
        "false",
        "true",
    ]
    assert dict(frequencies.cardinality(mixed, ["a.b", "c d", "flag"]).collect()) == {
        "a.b": 4,
        "c d": 3,
        "flag": 2,
    }
    assert summary.modes(mixed, ["a.b", "c d", "flag"]) == {
        "a.b": 1.0,
        "c d": "a",
        "flag": True,
    }


def test_iqr_outliers_reports_percent_of_rows_and_non_missing_values(mixed):
    stats = outliers.iqr_outliers(mixed, ["a.b"]).first()
    assert (
        stats.q1,
        stats.q3,
        stats.outliers,
        stats.pct_of_rows,
        stats.pct_of_values,
    ) == (1.75, 4.75, 1, 20.0, 25.0)
    below_min = outliers.iqr_outliers(mixed, ["a.b"], min_count=5).first()
    assert (below_min.n, below_min.q1, below_min.upper_fence, below_min.outliers) == (
        4,
        None,
        None,
        0,
    )


def test_box_stats_clamps_whiskers_to_quartiles(mixed):
    stats = outliers.box_stats(mixed, outliers.iqr_fences(mixed, ["a.b"])).first()
    assert (stats.lower_whisker, stats.upper_whisker, stats.points_above) == (
        1.0,
        4.75,
        1,
    )


def test_correlation_matrix_uses_pairwise_complete_observations(table):
    rows = [(1, 1, 0.1), (2, 3, 0.1), (3, 4, 0.1), (None, 9, 0.1), (7, None, 0.1)]
    matrix_df = summary.correlation_matrix(
        table("`x.1` int, y int, flat double", rows), ["x.1", "y", "flat"]
    )
    cells = {(col_a, col_b): (n, corr) for col_a, col_b, n, corr in matrix_df.collect()}
    assert (
        cells["x.1", "y"] == cells["y", "x.1"] == (3, pytest.approx(0.981981, abs=1e-6))
    )
    assert (cells["y", "y"], cells["y", "flat"], cells["flat", "flat"]) == (
        (4, 1.0),
        (4, None),
        (5, None),
    )


def test_histogram_includes_max_in_last_bin_and_expands_zero_width_range(table, mixed):
    assert_same_rows(
        histograms.histogram(mixed, "a.b", 3),
        [(0, 1.0, 4.0, 3), (1, 4.0, 7.0, 0), (2, 7.0, 10.0, 1)],
    )
    assert_same_rows(
        histograms.histogram(table("x int", [(5,), (5,)]), "x", 2),
        [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 2)],
    )


@pytest.mark.parametrize(("positives", "imbalanced"), [(55, False), (56, True)])
def test_class_balance_flags_imbalance_strictly_above_tolerance(
    spark, positives, imbalanced
):
    balance_df = rates.class_balance(
        spark.range(100).selectExpr(f"int(id < {positives}) AS label"), "label"
    )
    assert {row.imbalanced for row in balance_df.collect()} == {imbalanced}


def test_pivot_target_rate_orders_columns_by_frequency(table):
    df = table(
        "label int, class int, kind string",
        [(1, 1, "a"), (0, 1, "z.z"), (1, 1, "z.z"), (1, 2, "z.z"), (9, 2, "a")],
    )
    pivot_df = rates.pivot_target_rate(df, "label", "class", "kind")
    assert pivot_df.columns == ["class", "z.z", "a"]
    assert_same_rows(pivot_df, [(1, 0.5, 1.0), (2, 1.0, None)])
