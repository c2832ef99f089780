"""Check the physical plan properties that affect query scalability."""

import contextlib
import io
import re

import pytest

from tabwright.queries import catalog

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, typical_dir):
    def explain(name, run=False):
        result_df = QUERIES[name](spark, typical_dir)
        buffer = io.StringIO()
        if run:
            result_df.collect()
        with contextlib.redirect_stdout(buffer):
            result_df.explain()
        return buffer.getvalue().split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "holdout_split",
        "stratified_split",
        "stratified_folds",
        "clean_passengers",
        "engineer_passenger_features",
        "impute_medians",
        "ordinal_encode",
        "outlier_rows",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\bExchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "describe_numeric_columns",
        "describe_rent_by_outcode",
        "rent_histograms",
        "gain_over_baseline",
    ],
)
def test_statistics_avoid_cross_joins_and_in_memory_percentiles(plan_of, name):
    assert not re.search(r"Cartesian|NestedLoop|percentile\(", plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("survival_rate_by_class_and_sex")
    assert (
        "PushedFilters: [In(survived, [0,1]), IsNotNull(pclass), IsNotNull(sex)]"
        in plan
    )
    assert "ReadSchema: struct<survived:bigint,pclass:bigint,sex:string>" in plan


def test_top_values_use_partial_window_limit_and_single_scan(plan_of):
    plan = plan_of("top_category_values", run=True)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_ranking_partitions_by_range_id(plan_of):
    shuffles = re.findall(r"\bExchange (\w+\(?\w*)", plan_of("rank_rentals_by_rent"))
    assert shuffles == ["hashpartitioning(_range"] * 2
