import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tabwright.functions.custom import apply_scalar_udf
from tabwright.functions.normal import normal_quantile, plotting_position
from tabwright.functions.numeric import (
    finite,
    is_finite,
    log_target,
    parse_decimal,
    parse_integer,
    parse_whole_number,
    percent,
)

NON_FINITE_VALUES = [math.nan, math.inf, -math.inf, None]


def test_only_finite_numbers_are_kept(evaluate):
    assert evaluate(finite, "double", [1.5, *NON_FINITE_VALUES]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(is_finite, "double", [1.5, *NON_FINITE_VALUES]) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(finite, "bigint", [-(2**63)]) == [-(2.0**63)]


def test_log_target_requires_finite_value_above_minus_one(evaluate):
    assert (
        evaluate(log_target, "double", [0.0, -1.0, -2.0, *NON_FINITE_VALUES])
        == [0.0] + [None] * 6
    )


def test_percent_rounds_half_to_even(evaluate):
    assert evaluate(
        lambda x: percent(x, F.lit(20_000), 2), "bigint", [25, 27, 203, 109]
    ) == [0.12, 0.14, 1.02, 0.54]
    assert evaluate(lambda x: percent(x, F.lit(0)), "bigint", [0]) == [0.0]


def test_decimals_are_parsed_strictly(evaluate):
    valid_inputs = {
        " 1.5 ": 1.5,
        "+1": 1.0,
        "1e0": 1.0,
        "1.": 1.0,
        ".5": 0.5,
        "-2E-1": -0.2,
    }
    invalid_inputs = [
        "1d",
        "12,5",
        "0x1F",
        "?",
        ".",
        "1e",
        "1\n",
        "\t1",
        "1e999",
        "inf",
        "NaN",
        "١",
        None,
    ]
    assert evaluate(parse_decimal, "string", valid_inputs) == list(
        valid_inputs.values()
    )
    assert set(evaluate(parse_decimal, "string", invalid_inputs)) == {None}
    infinities = evaluate(
        lambda x: parse_decimal(x, infinities=True), "string", ["-Infinity", "inf"]
    )
    assert infinities == [-math.inf, math.inf]


def test_whole_numbers_are_parsed_without_precision_loss(evaluate):
    expected = {
        " +7 ": 7,
        "1.0": 1,
        "1.5e1": 15,
        "1200e-2": 12,
        "0.05e2": 5,
        "0e999": 0,
        "-0.0": 0,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808.00": -(2**63),
        "9223372036854775808": None,
        "9223372036854775808.0": None,
        "1.5": None,
        "1201e-2": None,
        "1." + "0" * 60 + "1": None,
        "1e99999999999": None,
        "1e-99999999999": None,
        "1d": None,
    }
    assert (
        dict(zip(expected, evaluate(parse_whole_number, "string", list(expected))))
        == expected
    )
    assert evaluate(parse_integer, "string", [" -3 ", "1.0", "9" * 19]) == [
        -3,
        None,
        None,
    ]


def test_normal_quantiles_match_standard_library(evaluate):
    probabilities = [
        1e-300,
        1e-15,
        1e-11,
        1e-6,
        0.01,
        0.075,
        0.3,
        0.5,
        0.7,
        0.925,
        0.999,
        1 - 1e-12,
    ]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(normal_quantile, "double", probabilities) == pytest.approx(
        expected, rel=1e-13
    )


def test_plotting_positions(evaluate):
    def compute_quantiles(size):
        return evaluate(
            lambda x: normal_quantile(plotting_position(x, F.lit(size))),
            "bigint",
            range(1, size + 1),
        )

    assert compute_quantiles(4) == pytest.approx(
        [-0.998149, -0.291191, 0.291191, 0.998149], abs=1e-6
    )
    assert compute_quantiles(1) == [0.0]
    assert compute_quantiles(7)[3] == 0.0


def test_scalar_udf_receives_nulls_and_exact_integers(evaluate):
    def increment(x):
        return apply_scalar_udf(
            x, lambda value: -1 if value is None else value + 1, "bigint"
        )

    assert evaluate(increment, "bigint", [2**62 + 1, None]) == [2**62 + 2, -1]
