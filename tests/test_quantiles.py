import math

import numpy as np
import pytest

from tabwright.errors import DataError
from tabwright.operators import selection
from tabwright.operators.quantiles import column_quantiles, grouped_quantiles
from tabwright.operators.selection import OrderStatistics, Series

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 1.0]


def test_quartiles_interpolate_between_finite_values(table):
    df = table(
        "`a.b` double, empty double",
        [(x, None) for x in [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf]],
    )
    actual = column_quantiles(df, ["a.b", "empty"], [0.25, 0.5, 0.75])
    assert actual == {"a.b": (4, [1.75, 2.5, 4.75]), "empty": (0, [None, None, None])}


def test_column_quantiles_are_exact_for_extreme_distributions(table):
    rng, size = np.random.default_rng(1), 30_000
    columns = {
        "tight": 56.6 + rng.normal(0, 1e-11, size),
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-300, 300, size),
        "one_hot_value": np.where(
            rng.random(size) < 1 / 3, 0.25, rng.normal(0, 1, size)
        ),
        "one_outlier": np.append(rng.random(size - 1), 1e308),
    }
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    for name, (n, values) in column_quantiles(df, list(columns), PROBABILITIES).items():
        assert n == size
        assert values == pytest.approx(
            np.quantile(columns[name], PROBABILITIES), rel=1e-15, abs=0
        )


def test_order_statistics_preserve_bigint_precision(table):
    values = {
        None: [2**63 - 1 - step for step in range(500)],
        1: [-(2**63) + 3 * step for step in range(500)],
    }
    df = table(
        "label int, id bigint",
        [(label, value) for label in values for value in values[label]],
    )
    requested_ranks = [
        (Series("id", label), rank) for label in values for rank in (0, 1, 250, 499)
    ]
    actual = OrderStatistics(df, ["id"], "label").values_at(requested_ranks)
    assert actual == {
        (series, rank): sorted(values[series.stratum])[rank]
        for series, rank in requested_ranks
    }


def test_order_statistics_reject_too_many_strata(table, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BINS", 10)
    with pytest.raises(DataError, match="Too many"):
        OrderStatistics(
            table("label int, id int", [(label, 1) for label in range(11)]),
            ["id"],
            "label",
        )


def test_grouped_quantiles_with_skewed_group_sizes(table):
    rng = np.random.default_rng(2)
    groups = {
        "huge": np.append(rng.normal(0, 1, 9_000), [0.5] * 5_000),
        None: rng.random(3_000),
    }
    groups |= {f"tiny {i}": rng.random(1 + i % 4) for i in range(600)}
    rows = [(group, value) for group, values in groups.items() for value in values] + [
        ("no values", math.nan)
    ]
    probabilities_by_name = {f"p{index}": p for index, p in enumerate(PROBABILITIES)}
    actual = {
        group: quantiles
        for group, *quantiles in grouped_quantiles(
            table("g string, x double", rows), "x", ["g"], probabilities_by_name
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for group, values in groups.items():
        assert actual[group] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12
        )


def test_out_of_range_probabilities_are_rejected(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(table("x int", [(1,)]), ["x"], [50])
