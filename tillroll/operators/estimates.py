"""Approximate metrics with known error bounds, for datasets where exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double
from tillroll.functions.times import truncate_to_day
from tillroll.operators.activity import hour_slot, weekday_slot
from tillroll.operators.affinity import code_pairs
from tillroll.operators.baskets import min_support_count
from tillroll.operators.cadence import purchase_cadence
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.prepare import dated_lines
from tillroll.operators.rfm import score_sort_keys, rfm_metrics
from tillroll.operators.value import aov_clv_summary

# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_peak_orders(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders per weekday-and-hour ``slot``, per ``weekday`` and per ``hour``.

    Each task shuffles at most 168 sketches, which are merged to produce the coarser grains.
    """
    # Hash the invoice number because HLL sketches ignore empty strings.
    order_sketch = F.hll_sketch_agg(F.xxhash64("invoice_no"), SKETCH_PRECISION).alias(
        "orders"
    )
    slots = (
        dated_lines(sales.filter(F.col("invoice_no").isNotNull()))
        .groupBy(weekday_slot(), hour_slot())
        .agg(order_sketch)
    )
    grain = (
        F.when(F.col("hour").isNull(), "weekday")
        .when(F.col("day_of_week").isNull(), "hour")
        .otherwise("slot")
    )
    return (
        slots.groupingSets(
            [["day_of_week", "hour"], ["day_of_week"], ["hour"]], "day_of_week", "hour"
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"))
        .select(grain.alias("grain"), "*")
    )


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``customers`` per ``sale_day``, which can be stored and merged over any period."""
    return (
        dated_lines(sales)
        .groupBy(truncate_to_day("invoice_ts").alias("sale_day"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"))
    )


def active_customers(
    sketches: DataFrame, lookback_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Estimate rolling distinct customers for each day with sales, one column per window (e.g. ``active_30d``)."""
    exploded_sketches = sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(max(lookback_days) - 1)))
    )

    def estimate_active(days: int) -> Column:
        window_sketch = F.when(F.col("days_later") < days, F.col("customers"))
        return F.hll_sketch_estimate(
            F.hll_union_agg(window_sketch, allowDifferentLgConfigK=True)
        ).alias(f"active_{days}d")

    # Shuffling the daily sketches first is cheaper than shuffling every task's partial unions.
    return (
        exploded_sketches.withColumn("sale_day", F.date_add("sale_day", "days_later"))
        .join(sketches.select("sale_day"), "sale_day", "left_semi")
        .repartition("sale_day")
        .groupBy("sale_day")
        .agg(*map(estimate_active, lookback_days))
    )


def approx_rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Compute RFM scores from approximate quantiles without sorting. Equal values get the same score."""
    metrics = rfm_metrics(sales)
    sort_keys = {
        name: F.coalesce(value.cast("double"), F.lit(float("-inf")))
        for name, value in score_sort_keys().items()
    }
    quantiles = [edge / num_buckets for edge in range(1, num_buckets)]
    cut_points = metrics.agg(
        *[
            F.percentile_approx(value, quantiles, PERCENTILE_ACCURACY).alias(name)
            for name, value in sort_keys.items()
        ]
    ).first()
    scores = [
        sum(
            ((value > cut_point).cast("int") for cut_point in cut_points[name] or ()),
            F.lit(1),
        ).alias(name)
        for name, value in sort_keys.items()
    ]
    return metrics.select(
        "customer_id", "recency", "frequency", as_double("monetary"), *scores
    )


def approx_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of ``aov``, ``clv`` and ``cadence``. Each result is an observed value."""
    cadences = purchase_cadence(sales).selectExpr(
        "'cadence' AS metric", "avg_cadence_days AS value"
    )
    values = (
        aov_clv_summary(sales)
        .unpivot([], ["aov", "clv"], "metric", "value")
        .unionByName(cadences)
    )
    percentile_values = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        values.groupBy("metric")
        .agg(percentile_values.alias("amounts"))
        .select("metric", F.posexplode("amounts").alias("index", "amount"))
        .select(
            "metric", F.get(F.lit(list(percentiles)), "index").alias("pct"), "amount"
        )
    )


def frequent_pairs(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the code pairs with support of at least ``min_support``, without counting every pair.

    Uses Apriori pruning: both codes in a frequent pair must be frequent themselves, and at most
    (mean lines per basket / ``min_support``) codes qualify. Only their pairs are counted, so the
    number of counters does not grow with the data, and ``approx_count`` is exact.
    """
    catalogue = Catalogue.of(sales)
    pairs = code_pairs(
        catalogue, min_support_count(catalogue.sizes.basket_count(), min_support)
    )
    return pairs.withColumnRenamed("purchase_count", "approx_count")
