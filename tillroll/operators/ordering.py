"""Row numbers, equal-count buckets and running aggregates for groups too large for one task.

A window function sorts each of its groups in a single task. These operators return the same
results but split each group into chunks that are processed in parallel; only one summary row
per chunk is combined across the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null, safe_divide
from tillroll.sources.scratch import materialize


def number_runs(df: DataFrame, run: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` (1-based row number) and ``population`` (group size) to pre-sorted rows.

    Within each ``by`` group, rows with the same ``run`` value must be contiguous in one partition,
    and the ``run`` values must increase in sort order.
    """
    indexed = materialize(
        df.withColumns({"_run": run, "_serial": F.monotonically_increasing_id()})
    )
    run_key = F.struct(*by, "_run").alias("_piece")
    group_window = Window.partitionBy(*by)
    run_stats = indexed.groupBy(*by, "_run").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets = run_stats.select(
        run_key,
        (F.sum("_rows").over(group_window.orderBy("_run")) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("population"),
    )
    joined = indexed.select("*", run_key).join(materialize(offsets), "_piece")
    return joined.select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "population",
    )


def with_position(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (equivalent to ``row_number``) and ``population`` (group size) per ``by`` group.

    Rows are range-partitioned on both the group and sort keys, so a large group can span multiple
    tasks. End ``order`` with a unique key: it makes positions deterministic and allows long runs
    of tied values to be split across partitions.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return number_runs(sorted_df, F.spark_partition_id(), by)


def equal_count_bucket(buckets: int) -> Column:
    """Compute the equivalent of ``ntile(buckets)`` from the columns added by :func:`with_position`."""
    if buckets < 1:
        raise ValueError("There must be at least one bucket.")
    row_index = F.col("position") - 1
    base_size = F.call_function("div", F.col("population"), F.lit(buckets))
    large_bucket_count = F.col("population") % buckets
    index_if_large = F.call_function("div", row_index, base_size + 1)
    index_if_small = F.call_function(
        "div", row_index - large_bucket_count, F.greatest(base_size, F.lit(1))
    )
    return (
        F.when(index_if_large < large_bucket_count, index_if_large).otherwise(
            index_if_small
        )
        + 1
    ).cast("int")


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    order: Sequence[Column | str],
    period: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the ``aggregate`` of ``value`` over all preceding rows in the ``by`` group.

    ``aggregate`` must be ``sum``, ``min`` or ``max``. ``period`` must be non-decreasing along ``order``
    and limits how many rows one task sorts. Each period is seeded with a carry-forward row that
    holds the aggregate of all earlier periods.
    """
    frame = (Window.unboundedPreceding, -1)
    values_df = df.withColumns({name: value, "_period": period})
    group_window = Window.partitionBy(*by).orderBy("_period").rowsBetween(*frame)
    carry_forward_df = (
        values_df.groupBy(*by, "_period")
        .agg(aggregate(name).alias(name))
        .withColumns(
            {name: aggregate(name).over(group_window), "_carried": F.lit(True)}
        )
    )
    period_window = (
        Window.partitionBy(*by, "_period")
        .orderBy(F.desc("_carried"), *order)
        .rowsBetween(*frame)
    )
    return (
        values_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(name, aggregate(name).over(period_window))
        .filter(F.col("_carried").isNull())
        .drop("_period", "_carried")
    )


def with_running_share(
    df: DataFrame, amount_col: str, key: str, rows_per_task: int = 250_000
) -> DataFrame:
    """Rank rows by descending ``amount_col``, breaking ties by ``key``, and add the cumulative share of its total.

    Adds the columns of :func:`with_position`, ``share_before`` (excluding the current row) and
    ``share_so_far`` (including it).
    """
    ranked = with_position(df, [F.desc(amount_col), key])
    chunk = F.floor(F.col("position") / rows_per_task)
    running = with_preceding_aggregate(
        ranked, "_before", F.sum, F.col(amount_col), order=["position"], period=chunk
    )
    grand_total = ranked.agg(F.sum(amount_col)).scalar()
    prior_sum = zero_if_null("_before")
    shares = {
        "share_before": safe_divide(prior_sum, grand_total),
        "share_so_far": safe_divide(prior_sum + F.col(amount_col), grand_total),
    }
    return running.withColumns(shares).drop("_before")


def top_per_group(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark keeps only each task's top ``k`` rows per group before the shuffle, which limits skew.
    """
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(F.col("place") <= k)


def top_rows(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows, with their rank in ``place``, without a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
