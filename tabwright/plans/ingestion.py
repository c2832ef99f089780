"""Ingest raw CSV files into a single typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.plans.study import Study
from tabwright.sources.csv_records import parse_records
from tabwright.sources.outputs import OutputFolder


def ingest(
    lines_df: DataFrame,
    study: Study,
    required_columns: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Parse CSV lines into the study's full schema, write the records, and read back the accepted ones.

    A single pass writes valid records to the ``records/status=accepted`` partition, and all other records,
    with their rejection reason, to ``records/status=rejected``.
    """
    return _write_and_read_accepted(
        parse_records(lines_df, study.fields, required_columns), output_dir
    )


def ingest_modelling_table(
    lines_df: DataFrame, study: Study, output_dir: str | None = None
) -> DataFrame:
    """Like ``ingest``, but parse only the feature and target columns, all of which are required in each file.

    Leakage columns are never read, because a study cannot use them as features. Records with a missing or
    invalid target are rejected.
    """
    columns = [*study.features.names, study.target]
    return _write_and_read_accepted(
        parse_records(
            lines_df, study.fields_named(columns), columns, filled=[study.target]
        ),
        output_dir,
    )


def _write_and_read_accepted(
    records_df: DataFrame, output_dir: str | None
) -> DataFrame:
    with_status_df = records_df.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'rejected') AS status"
    )
    stored_df = OutputFolder.at(records_df.sparkSession, output_dir).write_table(
        "records", with_status_df, ["status"]
    )
    return stored_df.filter("status = 'accepted'").drop("reason", "line_text", "status")
