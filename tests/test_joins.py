import pytest
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.operators import joins
from tests.comparison import assert_same_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have join key 7, and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 24_000, numPartitions=24).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(12_000).selectExpr("CAST(id AS INT) AS key", "id * 2 AS twice")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert_same_rows(
        joins.salted_join(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how).collect(),
    )


def test_hot_keys_are_distributed_across_partitions(facts, lookup, nothing_is_small):
    joined = (
        joins.join_lookup(facts, lookup, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    for is_hot in (joined.key == 7, joined.key.isna()):
        assert joined[is_hot].task.value_counts(normalize=True).max() <= 0.5


def test_broadcast_size_check_includes_nested_strings(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(
        table("key int, nested struct<text: string>", [(1, {"text": "x" * 500})])
    )
    assert not joins.fits_broadcast(
        table("key int, nested struct<text: string>", [(1, {"text": "x" * 1_000})])
    )


def test_add_group_aggregates_handles_null_group_keys(table):
    df = table("g string, x int", [("a", 1), ("a", 2), (None, 4)])
    assert_same_rows(
        joins.add_group_aggregates(df, ["g"], total=F.sum("x")),
        [("a", 1, 3), ("a", 2, 3), (None, 4, 4)],
    )
    assert_same_rows(
        joins.add_group_aggregates(df, [], total=F.sum("x")),
        [("a", 1, 7), ("a", 2, 7), (None, 4, 7)],
    )


def test_reindex_adds_missing_keys_and_drops_keys_outside_domain(table):
    counts_df = table("class int, n int", [(1, 5), (4, 2)])
    assert_same_rows(
        joins.reindex_to_domain(counts_df, "class", [1, 2], {"n": 0}), [(1, 5), (2, 0)]
    )


def test_align_by_key_rejects_mismatched_row_counts(table):
    with pytest.raises(DataError, match="2 rows with 1 rows"):
        joins.align_by_key(table("id int", [(1,), (2,)]), table("id int", [(1,)]), "id")
