"""Test that the distributed ordering operators exactly match Spark's single-task window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tillroll.operators.ordering import (
    equal_count_bucket,
    with_position,
    with_preceding_aggregate,
    with_running_share,
)


@pytest.fixture(scope="module")
def scores(spark):
    """Build low-cardinality scores for one large group, a null-key group and groups of 1 to 12 rows."""
    rng = random.Random(3)
    groups = (
        ["large"] * 200
        + [None] * 9
        + [f"of {size}" for size in range(1, 13) for _ in range(size)]
    )
    rows = [
        (group, row_id, rng.choice([None, 1, 1, 1, 2, 3]))
        for row_id, group in enumerate(groups)
    ]
    return make_df(spark, rng.sample(rows, len(rows)), "team string, id int, score int")


@pytest.mark.parametrize("by", [[], ["team"]])
def test_positions_and_buckets_match_row_number_and_ntile(scores, split_up, by):
    order = [F.desc("score"), "id"]
    bucket_counts = (1, 2, 5, 7, 1000)
    window = Window.partitionBy(*by).orderBy(*order)
    expected = scores.select(
        "id",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*by)),
        *[F.ntile(num_buckets).over(window) for num_buckets in bucket_counts],
    )
    actual = with_position(scores, order, by).select(
        "id", "position", "population", *map(equal_count_bucket, bucket_counts)
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_large_group_of_ties_is_split_across_partitions(scores, split_up):
    tied = scores.filter((F.col("team") == "large") & (F.col("score") == 1))
    assert len(with_position(tied, ["score", "id"], ["team"]).inputFiles()) >= 3


def test_rejects_zero_buckets():
    with pytest.raises(ValueError, match="bucket"):
        equal_count_bucket(0)


@pytest.mark.parametrize("aggregate", [F.sum, F.max, F.min])
def test_preceding_aggregates_accumulate_across_periods(scores, split_up, aggregate):
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_preceding_aggregate(
        scores,
        "so_far",
        aggregate,
        F.col("score"),
        by=["team"],
        period=F.floor(F.col("id") / 2),
        order=["id"],
    )
    assert collect_sorted(actual) == collect_sorted(
        scores.withColumn("so_far", aggregate("score").over(window))
    )


def test_running_shares_are_independent_of_rows_per_task(scores):
    non_null_scores = scores.dropna(subset=["score"])
    actual = with_running_share(non_null_scores, "score", "id", rows_per_task=3)
    assert collect_sorted(actual) == collect_sorted(
        with_running_share(non_null_scores, "score", "id")
    )
    assert tuple(actual.agg(F.min("share_before"), F.max("share_so_far")).first()) == (
        0,
        1,
    )
