from statistics import NormalDist

import numpy as np
import pytest

from tabwright.operators import diagnostics, metrics
from tabwright.queries import evaluation
from tests.comparison import connect_duckdb

# Confusion matrix counts (tn, fp, fn, tp), expected accuracy and expected F1 for each model.
CLASSIFIERS = {
    "baseline": ((92, 18, 19, 50), 0.7932960893854749, 0.7299270072992701),
    "engineered": ((97, 13, 19, 50), 0.8212290502793296, 0.7575757575757576),
    "forest": ((92, 18, 17, 52), 0.8044692737430168, 0.7482014388489209),
    "boosted": ((94, 16, 20, 49), 0.7988826815642458, 0.7313432835820896),
    "never positive": ((3, 0, 0, 0), 1.0, 0.0),
}


@pytest.fixture
def scored(table):
    return table(
        "id int, actual double, predicted double",
        [(1, 1.0, 2.0), (2, 2.0, 2.0), (3, 3.0, 1.0), (4, 10.0, 6.0), (5, 1.0, None)],
    )


def test_classification_metrics_and_gain_over_baseline(table):
    rows = [
        (name, *labels)
        for name, (counts, _, _) in CLASSIFIERS.items()
        for labels, count in zip(metrics.CONFUSION_CELLS.values(), counts)
        for _ in range(count)
    ]
    scores_df = metrics.classification_metrics(
        table("model_name string, actual int, predicted int", rows), ["model_name"]
    )
    metrics_by_model = {
        row.model_name: row
        for row in metrics.add_gain_over_baseline(scores_df).collect()
    }
    for name, (counts, accuracy, f1) in CLASSIFIERS.items():
        row = metrics_by_model[name]
        assert ((row.tn, row.fp, row.fn, row.tp), row.accuracy, row.f1) == (
            counts,
            accuracy,
            f1,
        )
        assert row.f1_gain == f1 - CLASSIFIERS["baseline"][2]
    assert metrics.select_best_model(scores_df, "f1").first().model_name == "engineered"
    assert {
        row.f1_gain
        for row in metrics.add_gain_over_baseline(scores_df, "absent").collect()
    } == {None}


def test_regression_metrics(scored):
    assert metrics.regression_metrics(scored).first() == pytest.approx(
        (4, 2.291288, 1.75, 0.58), abs=1e-6
    )
    assert (
        metrics.regression_metrics(scored.selectExpr("0.1D AS actual", "predicted"))
        .first()
        .r2
        is None
    )


def test_overfitting_gap_threshold_is_inclusive(table):
    rows = [
        ("a", "train", 0.5),
        ("a", "test", 0.25),
        ("b", "train", 0.5),
        ("b", "test", 0.3),
        ("c", "train", 0.5),
    ]
    result_df = metrics.check_overfitting(
        table("model_name string, split_name string, r2 double", rows), gap=0.25
    )
    assert [row.verdict for row in sorted(result_df.collect())] == [
        "potential overfitting",
        "consistent",
        None,
    ]


def test_single_model_diagnostics(scored):
    assert diagnostics.error_stats(scored).first() == pytest.approx(
        (4, 1.75, 1.5, 1.707825, 4.0, 3.7), abs=1e-6
    )
    worst_df = diagnostics.worst_predictions(scored, "id", k=2)
    assert worst_df.select("position", "id").collect() == [(1, 4), (2, 3)]
    binned_errors_df = diagnostics.error_by_actual(scored, bins=3).select(
        "bin", "n", "mean_abs_error", "median_error"
    )
    assert sorted(binned_errors_df.collect()) == [(0, 3, 1.0, 1.5), (2, 1, 4.0, 1.5)]
    assert [row.id for row in sorted(diagnostics.qq_table(scored, "id").collect())] == [
        1,
        2,
        3,
        4,
    ]
    assert diagnostics.qq_table(scored.where("id = 1"), "id").collect() == [
        (1, 1, -1.0, 0.0, None, None)
    ]


def test_residual_normal_quantiles_match_reference(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT DISTINCT model_name, prediction_id, ln(1 + rent) - predicted AS residual
           FROM rent_predictions JOIN rentals USING (rental_id)
           WHERE split_name = 'test' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
           ORDER BY residual, prediction_id"""
    )
    result = (
        evaluation.residual_normal_quantiles(spark, awkward_dir)
        .toPandas()
        .sort_values("position")
    )
    assert len(result) == len(expected)
    for model_name, rows in expected.df().groupby("model_name"):
        actual, n = result[result.model_name == model_name], len(rows)
        probabilities = [
            1 - 0.5 ** (1 / n),
            *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
        assert list(actual.position) == list(range(1, n + 1))
        assert list(actual.prediction_id) == list(rows.prediction_id)
        assert list(actual.normal_quantile) == pytest.approx(quantiles)
        assert np.allclose(
            actual[["slope", "intercept"]], np.polyfit(quantiles, rows.residual, 1)
        )
