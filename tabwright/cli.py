"""Command-line interface: ``python -m tabwright <job> --input ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import DataError, InputError, LeakageError
from tabwright.operators.summary import profile
from tabwright.plans import (
    classification,
    exploration,
    ingestion,
    preparation,
    regression,
)
from tabwright.plans.passengers import (
    CATEGORICAL_PCLASS_FEATURES,
    FEATURE_ENGINEERING,
    EXPLORATION_CONFIG,
    ENGINEERING_MISSING_RELATIVES_AS_ZERO,
    NUMERIC_ONLY_FEATURES,
    PASSENGERS,
    REQUIRED_COLUMNS,
    ENGINEERING_WITH_IS_ALONE,
)
from tabwright.plans.rentals import EXTREME_RENT_THRESHOLD, RENTALS
from tabwright.queries import catalog
from tabwright.session import build_session
from tabwright.sources.csv_lines import read_csv_lines
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import read_source

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]
FEATURE_SETS = {
    "standard": PASSENGERS.features,
    "numeric": NUMERIC_ONLY_FEATURES,
    "class-as-category": CATEGORICAL_PCLASS_FEATURES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        options.job(build_session(options.master), options).show(
            options.rows, truncate=60
        )
    except (InputError, LeakageError, DataError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job subcommand sets ``job`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Profile, prepare and model tables on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="a CSV or Parquet path, or table:NAME"
        )
        subparser.add_argument("--output", help="the folder to save results in")
        subparser.set_defaults(job=job)
        return subparser

    grid_kwargs = {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'settings to search, such as {"trees": [100, 200]}',
    }
    add_command("profile", _run_profile)
    add_command("survival-ingest", _run_survival_ingest)
    add_command("survival-export", _run_survival_export)
    add_command("survival-report", _run_survival_report)
    add_command("survival-prepare", _run_survival_prepare)
    add_command("survival-explore", _run_survival_explore)
    baseline_parser = add_command("survival-baseline", _run_survival_baseline)
    baseline_parser.add_argument(
        "--features", choices=[*FEATURE_SETS, "all"], default="standard"
    )
    improve_parser = add_command("survival-improve", _run_survival_improve)
    improve_parser.add_argument(
        "--forest-grid", default=classification.FOREST_GRID, **grid_kwargs
    )
    improve_parser.add_argument(
        "--boosted-grid", default=classification.BOOSTED_GRID, **grid_kwargs
    )
    search_parser = add_command("survival-search", _run_survival_search)
    search_parser.add_argument(
        "--forest-grid", default=classification.BROAD_FOREST_GRID, **grid_kwargs
    )
    search_parser.add_argument(
        "--boosted-grid", default=classification.BROAD_BOOSTED_GRID, **grid_kwargs
    )
    add_command("survival-chances", _run_survival_probabilities)
    add_command("rent-ingest", _run_rent_ingest)
    add_command("rent-prepare", _run_rent_prepare)
    study_parser = add_command("rent-study", _run_rent_study)
    study_parser.add_argument("--grid", default=regression.FOREST_GRID, **grid_kwargs)
    study_parser.add_argument(
        "--share", type=float, default=0.2, help="the share of training rows to tune on"
    )
    add_command("rent-score", _run_rent_score).add_argument(
        "--new", required=True, help="the rows to score, given like --input"
    )

    query_parser = subparsers.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query_parser.add_argument(
        "name", choices=catalog(), metavar="name", help="see the command list"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables as NAME.parquet"
    )
    query_parser.add_argument("--output", help="the folder to save results in")
    query_parser.set_defaults(job=_run_query)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile any table."""
    return _save_result(profile(read_source(spark, options.input)), options)


def _run_survival_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load raw passenger CSV files into one typed table and keep the rejected records."""
    return ingestion.ingest(
        read_csv_lines(spark, options.input),
        PASSENGERS,
        REQUIRED_COLUMNS,
        options.output,
    )


def _run_survival_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export all passengers as numeric features and labels."""
    return preparation.export_feature_set(
        spark, options.input, PASSENGERS, options.output
    )


def _run_survival_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report shape, missing values and duplicates before and after preprocessing."""
    return preparation.report_preprocessing(
        spark, options.input, PASSENGERS, options.output
    )


def _run_survival_prepare(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Save passenger training and test features, prepared without data leakage."""
    return preparation.prepare_classification(
        spark, options.input, PASSENGERS, options.output
    )


def _run_survival_explore(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Run exploratory analysis of passenger survival and save the chart data."""
    return exploration.explore_binary_target(
        spark, options.input, PASSENGERS, EXPLORATION_CONFIG, options.output
    )


def _run_survival_baseline(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Train and evaluate the logistic regression baseline."""
    if options.features == "all":
        return _save_result(
            classification.evaluate_all_columns_classifier(
                spark, options.input, PASSENGERS
            ),
            options,
        )
    features = FEATURE_SETS[options.features]
    return _save_result(
        classification.evaluate_baseline_classifier(
            spark, options.input, PASSENGERS, features
        ),
        options,
    )


def _run_survival_improve(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Tune a random forest and boosted trees on engineered features and compare them with the baseline."""
    return classification.compare_engineered_classifiers(
        spark,
        options.input,
        PASSENGERS,
        FEATURE_ENGINEERING,
        options.output,
        options.forest_grid,
        options.boosted_grid,
    )


def _run_survival_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a broad grid search of tree models on shuffled folds and compare the best with the all-columns baseline."""
    grids = options.forest_grid, options.boosted_grid
    return classification.search_models(
        spark,
        options.input,
        PASSENGERS,
        ENGINEERING_MISSING_RELATIVES_AS_ZERO,
        options.output,
        *grids,
    )


def _run_survival_probabilities(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Predict each labelled passenger's survival probability from all engineered features."""
    job = classification.engineered_classifier
    return _save_result(
        job(
            spark, options.input, PASSENGERS, ENGINEERING_WITH_IS_ALONE, options.output
        ),
        options,
    )


def _run_rent_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load raw rental CSV files into the modelling table and keep the rejected records."""
    return ingestion.ingest_modelling_table(
        read_csv_lines(spark, options.input), RENTALS, options.output
    )


def _run_rent_prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save rental training, validation and test features, prepared without data leakage."""
    return preparation.prepare_regression(spark, options.input, RENTALS, options.output)


def _run_rent_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Explore the rentals, compare three regressors, then tune and diagnose a random forest."""
    return regression.regression_study(
        spark,
        options.input,
        RENTALS,
        EXTREME_RENT_THRESHOLD,
        options.output,
        options.grid,
        options.share,
    )


def _run_rent_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save the best of three regressors and use it to predict rents for new listings."""
    predictions_df = regression.score_with_best_regressor(
        spark, options.input, options.new, RENTALS, options.output
    )
    return _save_result(predictions_df, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query from the catalog."""
    query = catalog()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    return _save_result(
        query(
            spark,
            options.data,
            **({"output_dir": options.output} if accepts_output_dir else {}),
        ),
        options,
    )


def _save_result(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Write ``df`` as the ``result`` table if an output directory is set."""
    return (
        OutputFolder(df.sparkSession, options.output).write_table("result", df)
        if options.output
        else df
    )
