"""Streaming results must not depend on arrival order, micro-batch boundaries, failures or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.errors import InputError
from tabwright.plans.passengers import NUMERIC_ONLY_FEATURES
from tabwright.queries import streams
from tabwright.streaming import jobs, runner
from tests import awkward_tables, brute_force


def run_incrementally_with_failure(spark, query, table_name, tmp_path, monkeypatch):
    """Write the source table in three chunks, running the query after each. The second run fails before commit."""
    tables = awkward_tables.build()
    source_table = tables[table_name]
    chunk_size = tables[table_name].num_rows // 3 + 1
    (tmp_path / "data").mkdir()
    data_dir = awkward_tables.write(
        tmp_path / "data", tables | {table_name: source_table.slice(0, chunk_size)}
    )
    output_dir = str(tmp_path / "output")
    query(spark, data_dir, output_dir)

    def run_batches_with_failure(stream_df, write_batch, *args):
        def write_batch_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("lost after writing")

        runner.run_batches(stream_df, write_batch_then_fail, *args)

    pq.write_table(
        source_table.slice(chunk_size, chunk_size),
        f"{data_dir}/{table_name}.parquet/second.parquet",
        write_statistics=False,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after writing"
    ):
        patch.setattr(jobs, "run_batches", run_batches_with_failure)
        query(spark, data_dir, output_dir)

    pq.write_table(
        source_table.slice(2 * chunk_size),
        f"{data_dir}/{table_name}.parquet/third.parquet",
        write_statistics=False,
    )
    return query(spark, data_dir, output_dir)


def test_each_passenger_is_scored_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scored = run_incrementally_with_failure(
        spark, streams.stream_survival_scoring, "new_passengers", tmp_path, monkeypatch
    )
    scored = scored.toArrow().to_pandas().set_index("passenger_id").sort_index()
    new_passengers = brute_force.read_deduplicated_passengers(awkward_dir)
    assert list(scored.booked_at.items()) == list(new_passengers.booked_at.items())
    expected = brute_force.predict_survival_probability(
        brute_force.read_labelled_passengers(awkward_dir),
        new_passengers,
        NUMERIC_ONLY_FEATURES,
    )
    assert np.allclose(scored.probability, expected, rtol=1e-6)


def test_missing_stream_source_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        streams.stream_rental_profile(spark, str(tmp_path))
