"""Check that each estimate is within its documented error bound of the exact pandas result."""

import numpy as np
import pytest

from tabwright.queries import profiling
from tests import brute_force


@pytest.fixture(params=["large", "awkward", "hollow", "empty"])
def folder(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def assert_near_quantile(values, estimate, p):
    if values.empty:
        assert estimate is None
    else:
        assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_quantile_estimates(spark, folder):
    rentals = brute_force.read(folder, "rentals")
    estimates = profiling.approx_quantiles(spark, folder).collect()
    assert len(estimates) == 14 * 4
    for column_name, percentile, n, estimate in estimates:
        values = rentals[column_name][np.isfinite(rentals[column_name])]
        assert n == len(values)
        assert_near_quantile(values, estimate, percentile / 100)


def test_outliers_are_counted_exactly_against_estimated_fences(spark, folder):
    rentals = brute_force.read(folder, "rentals").dropna(subset="rent")
    summary_rows = profiling.approx_outlier_summary(spark, folder).collect()
    assert len(summary_rows) == 7
    for row in summary_rows:
        values = rentals[row.column_name][np.isfinite(rentals[row.column_name])]
        assert_near_quantile(values, row.q1, 0.25)
        assert_near_quantile(values, row.q3, 0.75)
        assert (row.n, row.outliers) == (
            len(values),
            sum(not row.lower_fence <= x <= row.upper_fence for x in values),
        )


def test_cardinality_estimates(spark, folder):
    tables = {
        name: brute_force.read(folder, name) for name in ("passengers", "rentals")
    }
    estimates = profiling.approx_cardinality(spark, folder).collect()
    assert len(estimates) == 12 + 19
    for table_name, column_name, non_null_count, estimate in estimates:
        assert non_null_count == tables[table_name][column_name].count()
        assert estimate == pytest.approx(
            tables[table_name][column_name].nunique(), rel=0.04
        )


def test_frequent_value_estimates(spark, folder):
    passengers = brute_force.read(folder, "passengers")
    rentals = brute_force.read(folder, "rentals")
    estimates = profiling.approx_frequent_values(spark, folder).collect()
    for values in (
        passengers.full_name,
        passengers.ticket,
        passengers.cabin,
        rentals.outcode,
    ):
        counts = values.value_counts()
        non_null_count = values.count()
        estimates_by_value = {
            row.value: row for row in estimates if row.column_name == values.name
        }
        assert set(estimates_by_value) >= set(
            counts[counts > 0.002 * non_null_count].index
        )
        assert set(estimates_by_value) <= set(
            counts[counts >= 0.001 * non_null_count].index
        )
        for value, row in estimates_by_value.items():
            assert row.present == non_null_count
            assert abs(row.estimate - counts[value]) <= 0.001 * non_null_count
