import datetime
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators import ranking
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(table):
    rng = random.Random(3)
    texts = [None, "", "a", "B", 'q"\\', "～", "\U00010414"]
    start = datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc)
    rows = [
        (
            key,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(900)}"]),
            rng.choice([1.0, 1.0, None, math.nan, math.inf, -0.0, 0.0, rng.random()]),
            rng.choice(texts),
            start + datetime.timedelta(microseconds=rng.randrange(5_000)),
        )
        for key in range(12_000)
    ]
    return table(
        "id int, `the.group` string, x double, text string, at timestamp", rows
    )


@pytest.mark.parametrize("by", [[], ["the.group"]])
@pytest.mark.parametrize("first", ["x", "text", "at"])
def test_add_row_number_matches_window_function(skewed, by, first):
    window = Window.partitionBy(*(f"`{name}`" for name in by))
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy(first, "id")),
        F.count("*").over(window),
    )
    ranked_df = ranking.add_row_number(skewed, [first, "id"], by, size="size")
    assert ranked_df.columns == [*skewed.columns, "position", "size"]
    assert_same_rows(ranked_df.select("id", "position", "size"), expected_df.collect())


def test_skewed_group_is_split_into_balanced_ranges(skewed):
    ranges_df = ranking.assign_ranges(skewed, ["x", "id"], ["the.group"])
    sizes = [
        row["count"] for row in ranges_df.groupBy(ranking.RANGE_ID).count().collect()
    ]
    assert len(sizes) >= 8
    assert max(sizes) < sum(sizes) / 5


@pytest.mark.parametrize("k", [2, ranking.MAX_WINDOW_TOP_K + 1])
def test_top_k_per_group(skewed, k):
    ranked_df = skewed.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("text").orderBy(-F.col("id"))),
    )
    top_k_df = ranking.top_k_per_group(skewed, ["text"], [-F.col("id")], k)
    assert_same_rows(
        top_k_df.select("id", "position"),
        ranked_df.filter(f"position <= {k}").select("id", "position").collect(),
    )


def test_nulls_sort_last_and_ties_break_by_lowest_key(table):
    df = table("id int, x int", [(4, 7), (3, None), (2, 7), (1, 5)])
    assert [row.x for row in ranking.sort_rows(df, ["x"]).collect()] == [5, 7, 7, None]
    assert [
        row.x for row in ranking.sort_rows(df, ["x"], ascending=False).collect()
    ] == [7, 7, 5, None]
    assert [row.id for row in ranking.head(df, "id", 2).collect()] == [1, 2]
    assert ranking.get_extreme_row(df, "x", ["id"]).collect() == [(2, 7)]
    assert ranking.get_extreme_row(df, "x", ["id"], largest=False).collect() == [(1, 5)]
