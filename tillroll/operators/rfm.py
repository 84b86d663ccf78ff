"""Recency, frequency and monetary (RFM) scoring of customers. On every axis, 1 is the best score."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, safe_divide, total
from tillroll.functions.times import truncate_to_day, truncate_to_quarter
from tillroll.operators.ordering import equal_count_bucket, with_position
from tillroll.operators.prepare import dated_lines
from tillroll.operators.value import customer_totals
from tillroll.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")


def score_sort_keys() -> dict[str, Column]:
    """Return an ascending sort key per score that ranks the best customer first. Null recency sorts first."""
    return dict(
        zip(SCORES, [F.col("recency"), -F.col("frequency"), -F.col("monetary")])
    )


def snapshot_time(sales: DataFrame, timestamp_col: str = "invoice_ts") -> DataFrame:
    """Return one row with ``snapshot_ts``, the latest sale timestamp, used as the analysis reference time."""
    return sales.agg(F.max(timestamp_col).alias("snapshot_ts"))


def with_recency(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``snapshot_ts`` and ``recency``: calendar days from ``last_purchase`` to ``as_of`` or else the snapshot."""
    materialized = materialize(totals)
    reference_date = F.col("snapshot_ts") if as_of is None else F.lit(as_of)
    return materialized.withColumn(
        "snapshot_ts", snapshot_time(materialized, "last_purchase").scalar()
    ).withColumn("recency", F.datediff(reference_date, "last_purchase"))


def rfm_metrics(
    sales: DataFrame, as_of: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM metrics per customer, keeping ``monetary`` as an exact decimal.

    If ``as_of`` is given, metrics are computed as of the end of that day. ``by`` adds grouping
    columns; all groups are measured against the same snapshot.
    """
    if as_of is not None:
        sales = dated_lines(sales).filter(truncate_to_day("invoice_ts") <= F.lit(as_of))
    keys = [*by, "customer_id"]
    totals = customer_totals(sales, keys).drop("avg_cadence_days")
    return with_recency(totals, as_of).select(
        *keys, "last_purchase", *METRICS, "snapshot_ts"
    )


def rfm_scores(
    metrics: DataFrame, buckets: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Add the three RFM scores by splitting the customers of each ``by`` group into equal-count buckets.

    Ties are broken by customer ID, so scores are deterministic. The three rankings share one
    distributed sort, in which only the first of a customer's three rows carries the non-key columns.
    """
    keys, axis = [*by, "customer_id"], F.col("axis")
    value_cols = [name for name in metrics.columns if name not in keys]
    axes = F.posexplode(F.array(*score_sort_keys().values())).alias("axis", "standing")
    exploded = metrics.select("*", axes).withColumns(
        {name: F.when(axis == 0, F.col(name)) for name in value_cols}
    )
    ranked = with_position(exploded, ["standing", "customer_id"], [*by, "axis"])
    scores = [
        F.max(F.when(axis == index, F.col("score"))).alias(name)
        for index, name in enumerate(SCORES)
    ]
    return (
        ranked.withColumn("score", equal_count_bucket(buckets))
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in value_cols], *scores)
        .select(*metrics.columns, *SCORES)
    )


def with_segment(scores: DataFrame) -> DataFrame:
    """Add the concatenated scores (``rfm_segment``, such as ``"125"``) and their sum (``rfm_score_sum``)."""
    return scores.withColumns(
        {
            "rfm_segment": F.concat_ws("", *SCORES),
            "rfm_score_sum": sum(map(F.col, SCORES)),
        }
    )


def rfm_segmentation(
    sales: DataFrame, buckets: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment, optionally ranked within ``by`` groups."""
    metrics = rfm_metrics(sales, by=by).select(*by, "customer_id", *METRICS)
    return with_segment(rfm_scores(metrics, buckets, by)).withColumn(
        "monetary", as_double("monetary")
    )


def segmented_totals(sales: DataFrame, buckets: int = 5) -> DataFrame:
    """Return all ``customer_totals`` columns, including cadence, plus recency, scores and segment."""
    return with_segment(
        rfm_scores(with_recency(customer_totals(sales)).drop("snapshot_ts"), buckets)
    )


def segment_value_summary(sales: DataFrame, buckets: int = 5) -> DataFrame:
    """Summarize size, revenue, average order value and purchase cadence per segment."""
    segments = (
        segmented_totals(sales, buckets)
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("frequency").alias("total_orders"),
            F.sum("monetary").alias("revenue"),
            F.avg("avg_cadence_days").alias("mean_cadence_days"),
        )
    )
    # The unpartitioned window has only one row per segment: at most 125 with five buckets.
    return segments.select(
        "rfm_segment",
        "customers",
        "total_orders",
        as_double("revenue"),
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())).alias(
            "revenue_share"
        ),
        safe_divide("revenue", "total_orders").alias("aov"),
        "mean_cadence_days",
    )


def _quarterly_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics at the end of every quarter with any sales, from their first quarter on."""
    invoices = (
        dated_lines(sales)
        .groupBy(
            "customer_id",
            "invoice_no",
            truncate_to_quarter("invoice_ts").alias("quarter"),
        )
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.sum("line_total").alias("spent"),
        )
    )
    # An invoice that spans quarters counts as a new order only in its first quarter.
    first_quarter = F.min("quarter").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    activity = materialize(
        invoices.withColumn(
            "is_new",
            F.col("invoice_no").isNotNull() & (F.col("quarter") == first_quarter),
        )
        .groupBy("customer_id", "quarter")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_new").alias("new_orders"),
            total("spent").alias("spent"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    running_totals = activity.withColumns(
        {
            "frequency": F.sum("new_orders").over(customer_window),
            "monetary": F.sum("spent").over(customer_window),
            "next_active": F.lead("quarter").over(customer_window),
        }
    ).withColumn("calendar", activity.agg(F.collect_set("quarter")).scalar())
    quarters_to_fill = F.filter(
        "calendar",
        lambda quarter: (quarter >= F.col("quarter"))
        & F.coalesce(quarter < F.col("next_active"), F.lit(True)),
    )
    recency = F.datediff(
        F.last_day(F.add_months("quarter_start", 2)), "last_purchase"
    ).alias("recency")
    return running_totals.withColumn(
        "quarter_start", F.explode(quarters_to_fill)
    ).select("quarter_start", "customer_id", recency, "frequency", "monetary")


def rfm_migration(sales: DataFrame, buckets: int = 5) -> DataFrame:
    """Count customer transitions between score sums per quarter. ``from_score_sum`` is null for new customers."""
    scored = with_segment(
        rfm_scores(_quarterly_metrics(sales), buckets, by=["quarter_start"])
    )
    transitions = scored.select(
        "quarter_start",
        F.lag("rfm_score_sum")
        .over(Window.partitionBy("customer_id").orderBy("quarter_start"))
        .alias("from_score_sum"),
        F.col("rfm_score_sum").alias("to_score_sum"),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customers")
    )
