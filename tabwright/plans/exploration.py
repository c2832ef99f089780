"""Exploratory data analysis jobs. Charts are not rendered; the jobs output their underlying data as tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabwright.concurrency import run_concurrently
from tabwright.functions.columns import quote_identifiers, column
from tabwright.functions.numeric import finite, log_target, percent
from tabwright.functions.text import normalize_text
from tabwright.operators.cleaning import (
    drop_missing,
    filter_binary_labels,
    with_log_target,
)
from tabwright.operators.duplicates import count_duplicates
from tabwright.operators.frames import create_local_df, melt, select_columns, union_all
from tabwright.operators.frequencies import value_counts
from tabwright.operators.histograms import histogram, scatter_grid, stacked_histogram
from tabwright.operators.missing import count_missing_by_column, missing_report
from tabwright.operators.outliers import (
    box_stats,
    iqr_fences,
    iqr_outliers,
    outlier_rows,
)
from tabwright.operators.rates import class_balance, find_extreme_groups, target_rate
from tabwright.operators.summary import correlation_matrix, threshold_summary
from tabwright.plans.study import Study
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import Source
from tabwright.storage import materialise

TOP_MISSING_COLUMNS = 5
MIN_VALUES_FOR_OUTLIERS = 4


class ExplorationConfig(NamedTuple):
    """The group-by columns, keyed by summary section name, and the numeric measure column to explore."""

    groups: Mapping[str, str]
    measure: str


def explore_binary_target(
    spark: SparkSession,
    source: Source,
    study: Study,
    config: ExplorationConfig,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise a table with a binary target as rows of ``section``, ``item`` and ``value``.

    The sections cover class balance, the target rate per group, the groups with the highest and lowest rate, the
    columns with the most missing values and the measure's outliers. Writes them to the text file ``summary``, along
    with the tables ``class_distribution``, ``rates``, ``distribution_by_outcome`` and ``missingness``.
    """
    group_columns = list(config.groups.values())
    df = study.load(spark, source, [study.target, *group_columns, config.measure])
    output = OutputFolder.at(spark, output_dir)
    labelled_df = filter_binary_labels(df, study.target)
    string_columns = [
        name
        for name in group_columns
        if isinstance(df.schema[name].dataType, StringType)
    ]
    normalized_df = labelled_df.withColumns(
        {name: normalize_text(name) for name in string_columns}
    )

    balance_df, rates_df, missing_df, outliers_df, _ = run_concurrently(
        spark,
        lambda: output.write_table(
            "class_distribution", class_balance(df, study.target)
        ),
        lambda: output.write_table(
            "rates",
            target_rate(normalized_df, study.target, group_columns, margins=True),
        ),
        lambda: output.write_table("missingness", missing_report(df)),
        lambda: materialise(
            iqr_outliers(
                labelled_df, [config.measure], min_count=MIN_VALUES_FOR_OUTLIERS
            )
        ),
        lambda: output.write_table(
            "distribution_by_outcome",
            stacked_histogram(labelled_df, config.measure, study.target),
        ),
    )
    sections = [
        _class_balance_section(balance_df.withColumnRenamed(study.target, "class")),
        _rate_sections(rates_df, config),
        missing_df.filter(
            f"position <= {TOP_MISSING_COLUMNS} AND missing > 0"
        ).selectExpr(
            "'missing_pct' AS section", "column_name AS item", "missing_pct AS value"
        ),
        outliers_df.selectExpr(
            "column_name || '_outliers' AS section",
            "stack(3, 'count', double(outliers), 'min', min_outlier, 'max', max_outlier) AS (item, value)",
        ),
    ]
    summary_df = materialise(union_all(sections))
    output.write_report(
        "summary",
        summary_df.selectExpr("section || ' ' || item AS name", "value").orderBy(
            "name"
        ),
    )
    return summary_df


def _class_balance_section(balance_df: DataFrame) -> DataFrame:
    counts_df = balance_df.selectExpr("'count_' || class AS item", "double(n) AS value")
    imbalance_flag_df = balance_df.filter("class = 1").selectExpr(
        "'imbalanced' AS item", "double(imbalanced) AS value"
    )
    return counts_df.union(imbalance_flag_df).selectExpr("'balance' AS section", "*")


def _rate_sections(rates_df: DataFrame, config: ExplorationConfig) -> DataFrame:
    group_columns = list(config.groups.values())
    detail_df = drop_missing(rates_df, group_columns)
    section = F.coalesce(
        *(
            F.when(column(name).isNotNull(), section_name)
            for section_name, name in config.groups.items()
        )
    )
    if len(group_columns) > 1:
        is_detail_row = F.expr(
            " AND ".join(
                f"{name} IS NOT NULL" for name in quote_identifiers(group_columns)
            )
        )
        section = F.when(is_detail_row, "by_group").otherwise(section)
    extremes_df = find_extreme_groups(detail_df, group_columns).withColumnRenamed(
        "extreme", "section"
    )
    sections_df = union_all([rates_df.withColumn("section", section), extremes_df])
    item = F.concat_ws("/", *(column(name).cast("string") for name in group_columns))
    return sections_df.select(
        "section", item.alias("item"), F.col("rate").alias("value")
    )


def quality_report(df: DataFrame, study: Study, extreme: float) -> DataFrame:
    """Compute data quality metrics for the features and a numeric target, excluding rows with a missing target.

    Each row has a ``metric``, its ``column_name`` ("all" for table-level metrics), its ``value`` and, for counts,
    its ``percent``. Target values above the ``extreme`` threshold are counted as a separate metric.
    """
    labelled_df = drop_missing(
        select_columns(df, [*study.features.names, study.target]), [study.target]
    )
    missing_counts, duplicate_stats, outlier_stats, target_stats = run_concurrently(
        df.sparkSession,
        count_missing_by_column(labelled_df).collect,
        count_duplicates(labelled_df).first,
        lambda: iqr_outliers(
            labelled_df, [*study.features.numeric, study.target]
        ).collect(),
        threshold_summary(labelled_df, study.target, extreme).first,
    )
    row_count = duplicate_stats.row_count
    metrics = [
        ("rows", "all", row_count, None),
        (
            "missing_cells",
            "all",
            sum(row.missing for row in missing_counts),
            row_count * len(labelled_df.columns),
        ),
        ("duplicates", "all", duplicate_stats.duplicates, row_count),
        *(
            ("missing", row.column_name, row.missing, row_count)
            for row in missing_counts
        ),
        *(
            ("outliers", row.column_name, row.outliers, row_count)
            for row in outlier_stats
        ),
        (f"above_{extreme}", study.target, target_stats.above, row_count),
        ("min", study.target, target_stats.min_value, None),
        ("max", study.target, target_stats.max_value, None),
    ]
    report_df = create_local_df(
        df.sparkSession,
        metrics,
        "metric string, column_name string, value double, whole bigint",
    )
    return report_df.withColumn(
        "percent", F.when(F.col("whole").isNotNull(), percent("value", "whole"))
    ).drop("whole")


def target_histograms(df: DataFrame, study: Study, bins: int = 50) -> DataFrame:
    """Compute histograms of a numeric target on the raw and log scales, identified by the ``scale`` column."""
    long_df = melt(
        _select_raw_and_log_target(df, study), ["raw", "log"]
    ).withColumnRenamed("column_name", "scale")
    return histogram(long_df, "value", bins, ["scale"])


def target_box_plots(df: DataFrame, study: Study, output: OutputFolder) -> DataFrame:
    """Compute box plot statistics of the raw and log target, and write the outliers to the ``box_points`` table."""
    target_df = _select_raw_and_log_target(df, study)
    fences = iqr_fences(target_df, ["raw", "log"])
    output.write_table(
        "box_points",
        outlier_rows(target_df, study.key, fences).withColumnRenamed(
            "column_name", "scale"
        ),
    )
    return box_stats(target_df, fences).withColumnRenamed("column_name", "scale")


def feature_target_grids(df: DataFrame, study: Study, bins: int = 50) -> DataFrame:
    """Compute the ``scatter_grid`` of each numeric feature against the log target."""
    return scatter_grid(
        with_log_target(df, study.target, "_log"), study.features.numeric, "_log", bins
    )


def explore_numeric_target(
    df: DataFrame, study: Study, extreme: float, output: OutputFolder
) -> None:
    """Write the data quality report and all exploration tables for a regression study."""
    labelled_df = drop_missing(study.modelling_table(df), [study.target])
    output.build_tables(
        {
            "data_quality": lambda: quality_report(labelled_df, study, extreme),
            "missingness": lambda: missing_report(
                labelled_df.drop(study.key), digits=1
            ),
            "correlations": lambda: correlation_matrix(
                labelled_df, [*study.features.numeric, study.target]
            ),
            "target_histograms": lambda: target_histograms(labelled_df, study),
            "box_plots": lambda: target_box_plots(labelled_df, study, output),
            "feature_grid": lambda: feature_target_grids(labelled_df, study),
            "category_frequencies": lambda: value_counts(
                labelled_df, study.features.categorical
            ),
        }
    )


def _select_raw_and_log_target(df: DataFrame, study: Study) -> DataFrame:
    return df.select(
        column(study.key),
        finite(study.target).alias("raw"),
        log_target(study.target).alias("log"),
    )
