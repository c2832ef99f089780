"""End-to-end job tests covering supported inputs, saved outputs and error handling."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabwright.cli import main
from tabwright.errors import LeakageError
from tabwright.operators.schema import Features
from tabwright.operators.splits import part
from tabwright.plans import classification, exploration
from tabwright.plans.passengers import PASSENGERS, engineer_features
from tabwright.plans.rentals import RENTALS
from tabwright.plans.study import Study
from tabwright.queries import catalog, modelling
from tabwright.queries.tables import read_table
from tabwright.sources.csv_records import Field
from tests import brute_force
from tests.comparison import assert_same_rows

QUERIES = catalog()


def export_table_as_csv(data_dir, table_name, study, path: Path, drop=()) -> str:
    pdf = (
        brute_force.read(data_dir, table_name)
        .sort_values(study.key)
        .drop(columns=list(drop))
    )
    pdf.rename(columns={field.name: field.csv_name for field in study.fields}).to_csv(
        path, index=False
    )
    return str(path)


def read_saved_csv(output_dir: Path) -> pd.DataFrame:
    return pd.concat(pd.read_csv(part_file) for part_file in output_dir.glob("part-*"))


def read_saved_report(report_dir: Path) -> dict[str, str]:
    return dict(
        line.split(": ", 1)
        for path in report_dir.glob("*.txt")
        for line in path.read_text().splitlines()
    )


def test_csv_parquet_and_catalog_sources_give_same_result(spark, small_dir, tmp_path):
    passengers_df = read_table(spark, small_dir, "passengers")
    passengers_df.withColumnRenamed("survived", " SURVIVED ").createOrReplaceTempView(
        "manifest"
    )
    sources = [
        export_table_as_csv(small_dir, "passengers", PASSENGERS, tmp_path / "in.csv"),
        f"{small_dir}/passengers.parquet",
        "table:manifest",
    ]
    assert (
        len(
            {
                classification.evaluate_baseline_classifier(
                    spark, source, PASSENGERS
                ).first()
                for source in sources
            }
        )
        == 1
    )


def test_missing_key_is_generated_in_row_order(spark, small_dir, tmp_path):
    source = export_table_as_csv(
        small_dir, "rentals", RENTALS, tmp_path / "in.csv", drop=["rental_id"]
    )
    loaded = RENTALS.load(spark, source).toPandas().sort_values("rental_id")
    expected = brute_force.read(small_dir, "rentals").sort_values("rental_id")
    assert list(loaded.columns) == list(expected.columns) and loaded.rental_id.is_unique
    assert np.array_equal(
        loaded.sale_change_pct, expected.sale_change_pct, equal_nan=True
    )


@pytest.mark.parametrize(
    "feature", ["sale_price", "saleEstimate_valueChange.numericChange", "rent"]
)
def test_study_rejects_features_with_target_leakage(feature):
    with pytest.raises(LeakageError):
        replace(RENTALS, features=Features(numeric=("bedrooms", feature)))


def test_rerun_overwrites_only_its_own_outputs(spark, small_dir, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    QUERIES["ingest_rental_csv"](spark, small_dir, str(tmp_path))
    QUERIES["ingest_rental_csv"](spark, awkward_dir, str(tmp_path))
    stored = pd.read_parquet(tmp_path / "records")
    expected = brute_force.read(awkward_dir, "rental_csv").query("line_no > 0")[
        ["file_id", "line_no"]
    ]
    assert_same_rows(
        stored[["file_id", "line_no"]].values.tolist(), expected.values.tolist()
    )
    assert "record has no rent" in set(stored.reason[stored.status == "rejected"])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_unmanaged_data_is_never_overwritten(spark, small_dir, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "notes.txt").write_text("mine")
    for _ in range(2):
        with pytest.raises(FileExistsError, match="will not be replaced"):
            QUERIES["ingest_rental_csv"](spark, small_dir, str(tmp_path))
    assert (tmp_path / "records" / "notes.txt").read_text() == "mine"


def test_csv_type_check_uses_raw_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text("PassengerId,Age,Fare,clerk.note\n1,unknown,7,x\n")
    checks_df = PASSENGERS.check_types(spark, str(tmp_path / "in.csv")).select(
        "column_name", "valid"
    )
    assert dict(checks_df.collect()) == {
        "passenger_id": True,
        "age": False,
        "fare": True,
        "clerk.note": False,
    }


def test_load_parses_numeric_strings(spark, table):
    source = table(
        "PassengerId int, Survived string, Age string", [(1, "1.0", "unknown")]
    )
    assert PASSENGERS.load(spark, source, ["survived"]).collect() == [(1, 1, None)]


def test_travelling_alone_classifier_uses_is_alone_feature(
    spark, awkward_dir, tmp_path
):
    result_df = modelling.travelling_alone_survival_classifier(
        spark, awkward_dir, str(tmp_path)
    )
    derived_cols = ["passenger_id", "title", "family_size", "is_alone"]
    engineered_df = engineer_features(
        read_table(spark, awkward_dir, "passengers")
    ).where("survived IN (0, 1)")
    assert_same_rows(
        result_df.select(derived_cols), engineered_df.select(derived_cols).collect()
    )
    scored = result_df.toPandas().set_index("passenger_id").drop(columns="survived")
    rows, (numeric, categorical) = (
        brute_force.read_labelled_passengers(awkward_dir).join(scored),
        PASSENGERS.features,
    )
    features = Features((*numeric, "family_size", "is_alone"), (*categorical, "title"))
    assert np.allclose(
        rows.probability,
        brute_force.predict_survival_probability(
            rows[rows.split_name == "train"], rows, features
        ),
    )
    test = rows[rows.split_name == "test"]
    assert (
        float(read_saved_report(tmp_path / "report")["accuracy"])
        == ((test.probability > 0.5) == test.survived).mean()
    )


def test_cli_commands(spark, small_dir, tmp_path, capsys):
    source = export_table_as_csv(
        small_dir, "passengers", PASSENGERS, tmp_path / "in.csv"
    )
    main(["survival-ingest", "--input", source, "--output", str(tmp_path / "loaded")])
    accepted_dir = tmp_path / "loaded" / "records" / "status=accepted"
    assert len(pd.read_parquet(accepted_dir)) == 1_000
    main(["survival-baseline", "--input", str(accepted_dir), "--features", "numeric"])
    assert "accuracy" in capsys.readouterr().out
    main(["query", "class_balance", "--data", small_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "result")) == 2
    main(["list"])
    assert "class_balance: Measure" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        main(["rent-prepare", "--input", source])
    assert "Required columns are absent" in capsys.readouterr().err


def test_jobs_support_custom_study(spark):
    customers_df = spark.range(600).selectExpr(
        "id AS `customer.id`",
        "int(id % 10 > 6) AS churned",
        "double(id % 10) AS `monthly spend`",
        "concat('region ', id % 3) AS region",
    )
    fields = (
        Field("customer.id", "integer", "Id"),
        Field("churned", "integer", "Churned"),
    )
    study = Study(
        fields, "customer.id", "churned", Features(("monthly spend",), ("region",))
    )
    assert (
        classification.evaluate_baseline_classifier(spark, customers_df, study)
        .first()
        .accuracy
        == 1.0
    )
    summary_df = exploration.explore_binary_target(
        spark,
        customers_df,
        study,
        exploration.ExplorationConfig({"by_region": "region"}, "monthly spend"),
    )
    assert {("by_region", "region 1", 0.3), ("highest", "region 0", 0.3)} <= set(
        summary_df.collect()
    )
