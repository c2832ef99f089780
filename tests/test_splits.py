import math
from collections import Counter

import pytest

from tabwright.operators import splits
from tabwright.queries import splitting
from tests import brute_force

RANDOM_QUERIES = [
    splitting.holdout_split,
    splitting.stratified_split,
    splitting.three_way_split,
    splitting.stable_approx_split,
    splitting.shuffled_stratified_folds,
    splitting.bootstrap_sample,
]


def sizes(df, *columns):
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    )


@pytest.mark.parametrize(
    ("rows", "test", "validation"),
    [(0, 0, 0), (1, 1, 0), (15, 2, 1), (16, 2, 2), (5_003, 501, 500)],
)
def test_split_sizes_are_exact(spark, rows, test, validation):
    df = spark.range(rows)
    train = rows - test - validation
    assert sizes(splits.split(df, "id"), "split_name") == Counter(
        train=train, test=test + validation
    )
    three_way_counts = sizes(splits.three_way_split(df, "id"), "split_name")
    assert three_way_counts == Counter(train=train, test=test, validation=validation)


def test_stratified_split_uses_largest_remainder_allocation(spark):
    df = spark.range(891).selectExpr("id", "int(id >= 549) AS label")
    counts = sizes(splits.stratified_split(df, "id", "label"), "label", "split_name")
    assert counts == {
        (0, "test"): 110,
        (1, "test"): 69,
        (0, "train"): 439,
        (1, "train"): 273,
    }


def test_splits_support_string_keys_and_null_labels(table):
    df = table(
        "id string, label string", [(f"k{i:03}", [None, "a"][i % 2]) for i in range(40)]
    )
    assert sizes(
        splits.part(splits.stratified_split(df, "id", "label"), "test"), "label"
    ) == {None: 4, "a": 4}
    assert [
        row.fold for row in splits.assign_folds(df, "id", k=3).orderBy("id").collect()
    ] == [0] * 14 + [1] * 13 + [2] * 13


def test_fewer_rows_than_folds_or_bands(spark):
    assert splits.assign_folds(spark.range(3), "id").orderBy("id").collect() == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert splits.assign_equal_bands(spark.range(3), "id", 100).orderBy(
        "id"
    ).collect() == [(0, 0), (1, 33), (2, 66)]


def test_invalid_split_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split(spark.range(3), "id", test_size=20)
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_folds(spark.range(3), "id", k=1)


@pytest.mark.parametrize("query", RANDOM_QUERIES)
def test_result_depends_on_seed_but_not_row_order(
    spark, awkward_dir, reordered_dir, query
):
    result = {repr(row) for row in query(spark, awkward_dir).collect()}
    assert {repr(row) for row in query(spark, reordered_dir).collect()} == result
    assert {repr(row) for row in query(spark, awkward_dir, seed=1).collect()} != result


@pytest.mark.parametrize(
    ("query", "name", "share"),
    [
        (splitting.holdout_split, "test", 0.2),
        (splitting.stratified_split, "test", 0.2),
        (splitting.three_way_split, "validation", 0.1),
        (splitting.stable_approx_split, "test", 0.1),
        (splitting.stable_approx_split, "validation", 0.1),
        (splitting.shuffled_stratified_folds, 4, 0.2),
    ],
)
def test_split_proportions_are_uniform_across_id_ranges(
    spark, typical_dir, query, name, share
):
    in_split = [row[-1] == name for row in sorted(query(spark, typical_dir).collect())]
    for start in range(0, len(in_split) - 2_000, 2_000):
        assert abs(
            sum(in_split[start : start + 2_000]) - 2_000 * share
        ) < 4 * math.sqrt(2_000 * share * (1 - share))


def test_hash_split_is_stable_when_rows_are_added(spark):
    original_assignments = set(splits.hash_split(spark.range(500), "id").collect())
    assert original_assignments <= set(
        splits.hash_split(spark.range(-700, 2_000), "id").collect()
    )


def test_shuffled_folds_are_balanced_within_each_class(spark, awkward_dir):
    counts = sizes(
        splitting.shuffled_stratified_folds(spark, awkward_dir), "survived", "fold"
    )
    for label, row_count in (
        brute_force.read_labelled_passengers(awkward_dir)
        .survived.value_counts()
        .items()
    ):
        assert [counts[label, fold] for fold in range(5)] == [
            len(range(fold, row_count, 5)) for fold in range(5)
        ]


def test_bootstrap_samples_with_replacement(spark, typical_dir):
    rents = (
        brute_force.read(typical_dir, "rentals").set_index("rental_id").rent.dropna()
    )
    sample = splitting.bootstrap_sample(spark, typical_dir).toPandas()
    row_count = len(rents)
    sample_size = len(rents) // 5
    assert sorted(sample.draw_no) == list(range(sample_size))
    assert list(sample.rent) == list(rents[sample.rental_id])
    assert abs(
        sample.rental_id.nunique()
        - row_count * (1 - (1 - 1 / row_count) ** sample_size)
    ) < 1.5 * math.sqrt(sample_size)


def test_bootstrap_folds_keep_duplicate_rows_together(spark):
    assignments = splits.assign_bootstrap_folds(
        splits.bootstrap(spark.range(3_003), "id", fraction=1.0), "id"
    ).toPandas()
    assert list(assignments.fold.value_counts().sort_index()) == [
        601,
        601,
        601,
        600,
        600,
    ]
    assert (assignments.groupby("id").fold.nunique() > 1).sum() <= 4
