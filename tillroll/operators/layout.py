"""Helpers that control partitioning and query planning without changing results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

PAIRS_PER_TASK_SETTING = "spark.tillroll.pairsPerTask"
DEFAULT_PAIRS_PER_TASK = 2_000_000


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it once per row at this point in the plan.

    Catalyst inlines a column's expression into every filter on it and pushes that filter down to
    the scan, regardless of the expression's cost. It does neither with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates per non-null ``key`` without forcing each group into a single task.

    The totals are materialized before they are joined back: Spark splits a skewed partition in a
    join of two plain inputs, but not when one of them ends in an aggregation.
    """
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)


def get_pairs_per_task(spark: SparkSession) -> int:
    """Return the approximate number of pairs that one task can count in memory."""
    return int(spark.conf.get(PAIRS_PER_TASK_SETTING, str(DEFAULT_PAIRS_PER_TASK)))


def get_partition_count(spark: SparkSession, pair_count: int = 0) -> int:
    """Return the configured shuffle partition count, raised if needed to cover all cores and ``pair_count`` pairs."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        configured,
        spark.sparkContext.defaultParallelism,
        math.ceil(pair_count / get_pairs_per_task(spark)),
    )


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, for which adaptive query execution would use too few tasks."""
    return df.repartition(get_partition_count(df.sparkSession), *keys)
