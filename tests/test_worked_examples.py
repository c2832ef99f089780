"""Small test cases with hand-computed results. The CSV records are synthetic, and some are deliberately malformed."""

import math

import pytest

from tabwright.errors import DataError
from tabwright.operators import (
    frequencies,
    histograms,
    metrics,
    missing,
    rates,
    splits,
    summary,
)
from tabwright.operators.schema import Features
from tabwright.plans.exploration import quality_report
from tabwright.plans.study import Study
from tabwright.sources import csv_records
from tests.comparison import assert_same_rows


@pytest.fixture
def points(table):
    rows = [
        (10, 0, 0.0, "b"),
        (20, 0, 1.0, "a"),
        (30, 0, 4.0, "c"),
        (40, 1, 4.0, "c"),
        (50, 1, math.nan, None),
    ]
    return table("id long, label int, x double, kind string", rows)


@pytest.fixture
def lines(table):
    files = {
        1: ["Id, AGE ,note", "1,2.5,x", "2,NA,7", '3,"cut'],
        2: ["Id,Age,age", "1.5,old,1"],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, content in files.items()
        for line_no, line in enumerate(content)
    ]
    return table(csv_records.LINES_SCHEMA, rows)


def test_density_by_class(points):
    expected = [
        (0, 0, 1 / 3),
        (0, 1, 1 / 6),
        (1, 0, 0),
        (1, 1, 1 / 2),
        (2, 0, None),
        (2, 1, None),
    ]
    density_df = histograms.density_by_class(points, "x", "label", [0, 1, 2], bins=2)
    assert_same_rows(
        density_df,
        [
            (label, bin_idx, 2 * bin_idx, 2, density)
            for label, bin_idx, density in expected
        ],
    )


def test_stacked_histogram(points):
    expected = [
        (0, 0, 0, 2, 2, 0),
        (0, 1, 2, 4, 1, 0),
        (1, 0, 0, 2, 0, 2),
        (1, 1, 2, 4, 1, 1),
    ]
    assert_same_rows(
        histograms.stacked_histogram(points, "x", "label", bins=2), expected
    )


def test_scatter_grid(points):
    grid_df = histograms.scatter_grid(points, ["x"], "id", bins=2)
    assert_same_rows(grid_df, [("x", 0, 0, 0, 10, 2), ("x", 1, 1, 2, 25, 2)])


def test_missing_share_by_band(points):
    bands = [(0, 10, 30, 3, 0, 0), (1, 40, 50, 2, 1, 0.5)]
    expected = [
        (band, column, *stats) for band, *stats in bands for column in ("x", "kind")
    ]
    assert_same_rows(missing.missing_share_by_band(points, "id", bands=2), expected)


def test_profile(points):
    expected = [
        ("x", "numeric", 5, 1, 1, 3, 2.25, 2.5, None),
        ("kind", "categorical", 5, 1, 1, 3, None, None, "c"),
    ]
    assert_same_rows(summary.profile(points.select("x", "kind")), expected)


def test_distinct_values_and_top_values(points):
    expected = [
        ("kind", 1, "b", 10, 3),
        ("kind", 2, "a", 20, 3),
        ("kind", 3, "c", 30, 3),
    ]
    assert_same_rows(frequencies.distinct_values(points, ["kind"], "id"), expected)
    assert_same_rows(
        frequencies.distinct_values(points, ["kind"], "id", limit=2), expected[:2]
    )
    assert_same_rows(
        frequencies.top_values(points, ["kind"], top=2),
        [("kind", 1, "c", 2, 3), ("kind", 2, "a", 1, 3)],
    )


def test_quality_report(table):
    rows = [(1.0, 1.0), (1.0, 1.0), (None, 2.0), (2.0, 3.0), (3.0, 100.0), (9.0, None)]
    df = quality_report(
        table("x double, y double", rows),
        Study((), "id", "y", Features(("x",))),
        extreme=3,
    )
    per_column = [
        ("missing", "x", 1, 20),
        ("missing", "y", 0, 0),
        ("outliers", "x", 0, 0),
        ("outliers", "y", 1, 20),
    ]
    totals = [
        ("rows", "all", 5, None),
        ("missing_cells", "all", 1, 10),
        ("duplicates", "all", 1, 20),
    ]
    assert_same_rows(
        df,
        [
            *per_column,
            *totals,
            ("above_3", "y", 1, 20),
            ("min", "y", 1, None),
            ("max", "y", 100, None),
        ],
    )


def test_confusion_matrix_and_rank_by_fold_score(table):
    rows = [
        ("a", 0, 1, 1),
        ("a", 0, 0, 1),
        ("a", 1, 1, 0),
        ("b", 0, 1, 1),
        ("b", None, 1, 0),
    ]
    predictions_df = table(
        "model_name string, fold int, actual int, predicted int", rows
    )
    confusion_df = metrics.confusion_matrix(predictions_df)
    assert_same_rows(confusion_df, [(0, 0, 0), (0, 1, 1), (1, 0, 2), (1, 1, 2)])
    assert_same_rows(
        metrics.rank_by_fold_score(predictions_df),
        [("b", 1, 1, 1, 1, 1), ("a", 2, 1 / 3, 0, 2 / 3, 2)],
    )


def test_csv_type_inference_and_validation(lines):
    file1_types = [
        (1, 1, "Id", "integer", 2, 2),
        (1, 2, " AGE ", "float", 2, 1),
        (1, 3, "note", "string", 2, 2),
    ]
    file2_types = [
        (2, 1, "Id", "float", 1, 1),
        (2, 2, "Age", "string", 1, 1),
        (2, 3, "age", "integer", 1, 1),
    ]
    assert_same_rows(csv_records.infer_file_types(lines), file1_types + file2_types)
    checks_df = csv_records.validate_file_types(
        lines, {"Id": "integer", "Age": "float", "age": "float"}
    )
    assert [row.valid for row in sorted(checks_df.collect())] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]


def test_csv_required_columns_and_coercion_losses(lines):
    matches_df = csv_records.match_required_columns(lines, ["Age"])
    assert_same_rows(
        matches_df, [(1, "Age", 1, " AGE ", 2, True), (2, "Age", 2, "Age", 2, False)]
    )
    losses_df = csv_records.count_coercion_losses(lines, ["Age", "Fare"])
    assert_same_rows(
        losses_df,
        [("Age", 3, 1, 1, 1, 2.5, 2.5, 2.5), ("Fare", 0, 0, 0, 0, None, None, None)],
    )


def test_pivot_target_rate_enforces_max_columns(points):
    assert rates.pivot_target_rate(
        points, "label", "id", "kind", max_columns=3
    ).columns == ["id", "c", "a", "b"]
    with pytest.raises(DataError, match="max_columns"):
        rates.pivot_target_rate(points, "label", "id", "kind", max_columns=2)


@pytest.mark.parametrize(
    "cut",
    [
        splits.stratified_split,
        splits.stratified_kfold,
        lambda *args: splits.stratified_kfold(*args, shuffle=True),
    ],
)
def test_stratified_splits_are_unchanged_when_max_strata_is_exceeded(
    spark, monkeypatch, cut
):
    df = spark.range(3_003).selectExpr("id", "nullif(int(sqrt(id / 3)), 7) AS stratum")
    expected = cut(df, "id", "stratum").collect()
    monkeypatch.setattr("tabwright.operators.selection.MAX_STRATA", 1)
    assert_same_rows(cut(df, "id", "stratum"), expected)
