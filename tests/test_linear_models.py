"""Compare logistic regression and least squares with exact NumPy solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.models.training import predict
from tabwright.operators.schema import Features
from tabwright.plans import classification
from tabwright.plans.passengers import (
    CATEGORICAL_PCLASS_FEATURES,
    NUMERIC_ONLY_FEATURES,
    PASSENGERS,
)
from tabwright.queries import modelling, splitting
from tabwright.queries.tables import read_table
from tests import brute_force


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def load_passengers_with_assignment(spark, data_dir, query, assignment_col):
    assignments = (
        query(spark, data_dir).toPandas().set_index("passenger_id")[assignment_col]
    )
    return brute_force.read_labelled_passengers(data_dir).join(assignments)


def test_fit_logistic_rejects_single_class(spark, small_dir):
    labelled_df = classification.filter_labelled_rows(
        read_table(spark, small_dir, "passengers"), PASSENGERS
    )
    with pytest.raises(DataError, match="Both classes"):
        classification.fit_logistic(labelled_df.where("survived = 1"), PASSENGERS)


def test_new_passenger_probabilities_match_reference(spark, folder):
    new_passengers = brute_force.read_deduplicated_passengers(folder)
    expected = brute_force.predict_survival_probability(
        brute_force.read_labelled_passengers(folder),
        new_passengers,
        PASSENGERS.features,
    )
    scored = modelling.score_new_passengers(spark, folder).toPandas()
    assert sorted(scored.passenger_id) == sorted(new_passengers.index)
    assert np.allclose(scored.probability, expected[scored.passenger_id], rtol=1e-5)
    assert (scored.predicted == (scored.probability > 0.5)).all()


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (modelling.baseline_survival_classifier, PASSENGERS.features),
        (modelling.numeric_survival_classifier, NUMERIC_ONLY_FEATURES),
        (modelling.class_category_survival_classifier, CATEGORICAL_PCLASS_FEATURES),
    ],
)
def test_baselines_are_fitted_on_training_rows_only(
    spark, awkward_dir, query, features
):
    rows = load_passengers_with_assignment(
        spark, awkward_dir, splitting.stratified_split, "split_name"
    )
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    confusion_indices = (
        2 * test.survived
        + (brute_force.predict_survival_probability(train, test, features) > 0.5)
    ).astype(int)
    counts = (
        query(spark, awkward_dir)
        .select("train_rows", "test_rows", "tn", "fp", "fn", "tp")
        .first()
    )
    assert counts == (
        len(train),
        len(test),
        *np.bincount(confusion_indices, minlength=4),
    )


def test_cross_validation_excludes_held_out_fold_from_training(spark, awkward_dir):
    rows = load_passengers_with_assignment(
        spark, awkward_dir, splitting.stratified_folds, "fold"
    )
    scores = sorted(modelling.cross_validate_logistic(spark, awkward_dir).collect())
    assert [row.fold for row in scores] == list(range(5))
    for fold, n, positives, accuracy, f1 in scores:
        held_out = rows[rows.fold == fold]
        predicted = (
            brute_force.predict_survival_probability(
                rows[rows.fold != fold], held_out, PASSENGERS.features
            )
            > 0.5
        )
        assert (n, positives, accuracy) == (
            len(held_out),
            held_out.survived.sum(),
            (predicted == held_out.survived).mean(),
        )
        assert f1 == pytest.approx(
            2 * held_out.survived[predicted].sum() / (predicted.sum() + positives)
        )


def test_wide_classifier_encodes_every_category(spark, typical_dir):
    rows = load_passengers_with_assignment(
        spark, typical_dir, splitting.stratified_split, "split_name"
    )
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    baseline_accuracy = (
        (
            brute_force.predict_survival_probability(train, test, PASSENGERS.features)
            > 0.5
        )
        == test.survived
    ).mean()
    wide_metrics = modelling.wide_survival_classifier(spark, typical_dir).first()
    assert (
        wide_metrics.feature_count
        == 6
        + train[["full_name", "sex", "ticket", "cabin", "embarked"]].nunique().sum()
    )
    assert wide_metrics.accuracy > baseline_accuracy - 0.02


@pytest.mark.parametrize(
    ("vector_width", "solver"),
    [(10**6, "LogisticRegressionModel"), (10, "WideLogisticModel")],
)
def test_high_dimensional_solvers_converge_to_optimum(
    spark, small_dir, monkeypatch, vector_width, solver
):
    monkeypatch.setattr(
        "tabwright.preprocessing.preprocessor.MAX_VECTOR_WIDTH", vector_width
    )
    features = Features(("pclass", "age"), ("sex", "ticket"))
    train_df = classification.filter_labelled_rows(
        read_table(spark, small_dir, "passengers"), PASSENGERS
    )
    null_cabin_df = train_df.withColumn("cabin", F.lit(None).cast("string"))
    features_with_cabin = Features(features.numeric, ("sex", "cabin", "ticket"))
    model = classification.fit_logistic(null_cabin_df, PASSENGERS, features_with_cabin)
    assert type(model.stages[-1]).__name__ == solver
    for table_name in ("passengers", "new_passengers"):
        rows = brute_force.read_deduplicated_passengers(small_dir, table_name)
        expected = brute_force.predict_survival_probability(
            brute_force.read_labelled_passengers(small_dir), rows, features
        )
        scored = predict(
            model, read_table(spark, small_dir, table_name), ["passenger_id"]
        ).toPandas()
        assert np.allclose(
            scored.probability, expected[scored.passenger_id], rtol=0.01, atol=0
        )
        assert np.allclose(
            scored.probability, expected[scored.passenger_id], atol=0.001
        )
