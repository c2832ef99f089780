import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline

from tabwright.errors import DataError
from tabwright.operators.schema import Features
from tabwright.plans.passengers import FAMILY_SIZE_STEP, TITLE_STEP
from tabwright.preprocessing import (
    MedianImputer,
    ModeImputer,
    OneHot,
    Ordinal,
    Preprocessor,
    Standardizer,
)
from tests.comparison import assert_same_rows

SCHEMA = "id int, `x.y` double, `a b` string"
FEATURES = Features(("x.y",), ("a b",))


@pytest.fixture
def train(table):
    return table(
        SCHEMA,
        [(1, 1.0, "b"), (2, 2.0, "a"), (3, 3.0, "c"), (4, 10.0, "b"), (5, None, "a")],
    )


@pytest.fixture
def new(table):
    return table(SCHEMA, [(1, math.inf, None), (2, 3.7, "c"), (3, math.nan, "z")])


def test_imputers_use_training_median_and_smallest_mode(train, new):
    imputed_df = (
        Pipeline(stages=[MedianImputer(["x.y"]), ModeImputer(["a b"])])
        .fit(train)
        .transform(new)
    )
    assert_same_rows(imputed_df, [(1, 2.5, "a"), (2, 3.7, "c"), (3, 2.5, "z")])


def test_scaling_uses_population_stddev_after_imputation(spark, train):
    state = Preprocessor(FEATURES).fit(train).state(spark).collect()
    assert state[0][:6] == (
        "x.y",
        0,
        "numeric",
        2.5,
        pytest.approx(3.7),
        pytest.approx(3.218695),
    )
    assert state[1] == ("a b", 1, "categorical", None, None, None, "a", 3)


def test_constant_column_standardizes_to_exactly_zero(table):
    constant_df = table("x double", [(0.1,)] * 30)
    assert set(
        Standardizer(["x"]).fit(constant_df).transform(constant_df).collect()
    ) == {(0.0,)}


@pytest.mark.parametrize(
    ("encoder", "names", "expected"),
    [
        (
            OneHot(["a b"]),
            ["a b_a", "a b_b", "a b_c"],
            [(1, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 1.0), (3, 0.0, 0.0, 0.0)],
        ),
        (
            OneHot(["a b"], drop_first=True),
            ["a b_b", "a b_c"],
            [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 0.0)],
        ),
        (Ordinal(["a b"]), ["a b"], [(1, -1), (2, 2), (3, -1)]),
    ],
)
def test_encoders_use_only_training_categories(train, new, encoder, names, expected):
    encoded_df = encoder.fit(train).transform(new.drop("x.y"))
    assert encoded_df.columns == ["id", *names]
    assert_same_rows(encoded_df, expected)


def test_feature_names_derive_from_input_columns(table):
    rows = [(3, 22.0, "male", "S"), (1, 38.0, "female", "C"), (2, None, "male", "Q")]
    df = table("Pclass int, Age double, Sex string, Embarked string", rows)
    fitted = Preprocessor(
        Features(("Pclass", "Age"), ("Sex", "Embarked")), encoding="onehot_drop_first"
    ).fit(df)
    assert fitted.feature_table(df).columns == [
        "Pclass",
        "Age",
        "Sex_male",
        "Embarked_Q",
        "Embarked_S",
    ]
    assert fitted.feature_table(df, prefixed=True).columns[1:3] == [
        "num__Age",
        "cat__Sex_male",
    ]


@pytest.mark.parametrize("encoding", ["onehot", "onehot_drop_first", "ordinal"])
@pytest.mark.parametrize("dense_width", [0, 128])
def test_feature_vector_matches_feature_table(
    train, new, monkeypatch, encoding, dense_width
):
    monkeypatch.setattr(
        "tabwright.preprocessing.preprocessor.MAX_DENSE_WIDTH", dense_width
    )
    fitted = Preprocessor(FEATURES, encoding=encoding).fit(train)
    vectors = [
        (row.id, *row.features.toArray()) for row in fitted.transform(new).collect()
    ]
    assert_same_rows(fitted.feature_table(new, ["id"]), vectors)


def test_one_hot_supports_high_cardinality_columns(table):
    df = table("x int", [(i,) for i in range(2_100)])
    assert OneHot(["x"]).fit(df).transform(df).columns == [
        f"x_{i}" for i in range(2_100)
    ]


def test_features_with_all_training_values_missing(table, new):
    fitted = Preprocessor(FEATURES).fit(table(SCHEMA, [(1, math.nan, None)]))
    assert_same_rows(
        fitted.compact_table(new, ["id"]), [(key, None, None) for key in (1, 2, 3)]
    )
    assert {tuple(row.features) for row in fitted.transform(new).collect()} == {(0.0,)}
    with pytest.raises(DataError, match="x.y.*a b"):
        fitted.require_usable()


def test_title_extraction(table):
    expected = {
        "A, Mr. B": "Mr",
        "A, Mlle. B": "Miss",
        "A, Mme. B": "Mrs",
        "A, Dr. B": "Rare",
        "A, the Countess. of B": "the Countess",
        "no title": "Unknown",
        None: "Unknown",
    }
    assert (
        dict(
            TITLE_STEP.transform(
                table("full_name string", [(name,) for name in expected])
            ).collect()
        )
        == expected
    )


def test_family_size_features(table):
    df = table("sibsp int, parch int", [(0, 0), (1, 2), (None, 0)])
    assert_same_rows(
        FAMILY_SIZE_STEP.transform(df), [(0, 0, 1, 1), (1, 2, 4, 0), (None, 0, None, 0)]
    )
    assert (None, 0, 1, 1) in replace(FAMILY_SIZE_STEP, missing_as_zero=True).transform(
        df
    ).collect()
    assert (2, 3, 0) in FAMILY_SIZE_STEP.transform(df.drop("sibsp")).collect()
