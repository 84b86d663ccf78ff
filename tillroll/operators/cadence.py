"""Repeat purchase cadence. Gaps are in calendar days: 0 within a day, 1 across midnight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, safe_divide
from tillroll.functions.times import truncate_to_day, truncate_to_month
from tillroll.operators.ordering import with_preceding_aggregate
from tillroll.operators.prepare import dated_lines
from tillroll.operators.rfm import with_recency
from tillroll.operators.value import customer_totals
from tillroll.sources.scratch import materialize


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute the gaps between each customer's consecutive distinct purchase timestamps.

    Sorting is per customer and month, so its size is bounded by the number of possible timestamps in a month.
    """
    purchases = dated_lines(sales).select("customer_id", "invoice_ts").distinct()
    with_previous_ts = with_preceding_aggregate(
        purchases,
        "previous_ts",
        F.max,
        F.col("invoice_ts"),
        by=["customer_id"],
        period=truncate_to_month("invoice_ts"),
        order=["invoice_ts"],
    )
    return with_previous_ts.dropna(subset=["previous_ts"]).withColumn(
        "gap_days", F.datediff("invoice_ts", "previous_ts")
    )


def purchase_cadence(sales: DataFrame) -> DataFrame:
    """Return the mean gap for each customer with at least two distinct purchase timestamps."""
    return (
        customer_totals(sales)
        .select("customer_id", "avg_cadence_days")
        .filter(F.col("avg_cadence_days").isNotNull())
    )


def overdue_customers(sales: DataFrame, cadence_multiplier: float = 2.0) -> DataFrame:
    """Return repeat customers who have been inactive for more than ``cadence_multiplier`` times their mean gap."""
    cadence = F.col("avg_cadence_days")
    return (
        with_recency(customer_totals(dated_lines(sales)).drop("frequency"))
        .filter((cadence > 0) & (F.col("recency") > cadence_multiplier * cadence))
        .select(
            "customer_id",
            "last_purchase",
            "recency",
            cadence,
            safe_divide("recency", cadence).alias("overdue_ratio"),
            as_double("monetary"),
        )
    )


def product_reorder_cadence(sales: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and days between reorders for each stock code.

    Each window partition has at most one row per calendar day, and Spark's median keeps one counter
    per distinct gap, so neither grows with a product's sales volume.
    """
    purchase_days = (
        dated_lines(sales.filter(F.col("stock_code").isNotNull()))
        .select("stock_code", "customer_id", truncate_to_day("invoice_ts").alias("day"))
        .distinct()
    )
    purchase_window = Window.partitionBy("stock_code", "customer_id").orderBy("day")
    gaps = purchase_days.select(
        "stock_code",
        F.row_number().over(purchase_window).alias("purchase_no"),
        F.datediff("day", F.lag("day").over(purchase_window)).alias("gap"),
    )
    return gaps.groupBy("stock_code").agg(
        F.count_if(F.col("purchase_no") == 1).alias("buyers"),
        F.count_if(F.col("purchase_no") == 2).alias("repeat_buyers"),
        F.count("gap").alias("gap_count"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
    )


def repurchase_survival(sales: DataFrame, max_purchase_no: int = 5) -> DataFrame:
    """Estimate the share of customers who repurchase within ``days`` days of their nth purchase day.

    A mean gap ignores customers who have not repurchased. This Kaplan-Meier estimate treats them as
    right-censored (``still_waiting``) at the latest sale date. Purchases beyond ``max_purchase_no`` are
    pooled into the last curve. Both windows have at most one row per calendar day in each partition.
    """
    purchase_days = materialize(
        dated_lines(sales)
        .select("customer_id", truncate_to_day("invoice_ts").alias("day"))
        .distinct()
    )
    purchase_window = Window.partitionBy("customer_id").orderBy("day")
    durations = purchase_days.withColumns(
        {
            "purchase_no": F.least(
                F.row_number().over(purchase_window), F.lit(max_purchase_no)
            ),
            "next_day": F.lead("day").over(purchase_window),
        }
    ).withColumn(
        "days",
        F.datediff(
            F.coalesce("next_day", purchase_days.agg(F.max("day")).scalar()), "day"
        ),
    )
    event_counts = durations.groupBy("purchase_no", "days").agg(
        F.count("next_day").alias("bought_again"),
        F.count_if(F.col("next_day").isNull()).alias("still_waiting"),
    )
    curve_window = Window.partitionBy("purchase_no")
    at_risk = F.sum(F.col("bought_again") + F.col("still_waiting")).over(
        curve_window.orderBy(F.desc("days"))
    )
    survival_prob = F.product(1 - safe_divide("bought_again", "at_risk")).over(
        curve_window.orderBy("days")
    )
    return event_counts.withColumn("at_risk", at_risk).withColumn(
        "share_back", 1 - survival_prob
    )
