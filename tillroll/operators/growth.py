"""Month-over-month revenue change, broken down by customer and by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null, safe_divide, total
from tillroll.functions.times import truncate_to_day, truncate_to_month
from tillroll.operators.prepare import dated_lines
from tillroll.sources.scratch import materialize


def _month_over_month(sales: DataFrame, key: str) -> DataFrame:
    """Return current and previous month's revenue and units per ``key`` and ``month_start``.

    ``now`` and ``before`` hold these totals and are null for a month without sales. Null keys form
    their own group. ``is_first`` marks a key's first month, and ``is_complete_month`` marks months
    whose last day is covered by the data. Each window partition has one row per calendar month.
    """
    totals = F.struct(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    ).alias("now")
    by_month = dated_lines(sales).groupBy(
        F.struct(key).alias("key"), truncate_to_month("invoice_ts").alias("month_start")
    )
    monthly = materialize(
        by_month.agg(totals, F.max(truncate_to_day("invoice_ts")).alias("last_sale"))
    )
    end_date = monthly.agg(F.max("last_sale")).scalar()
    current = monthly.withColumn(
        "is_first",
        F.row_number().over(Window.partitionBy("key").orderBy("month_start")) == 1,
    )
    previous = monthly.select(
        "key",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("now").alias("before"),
    )
    joined = current.join(
        previous.filter(F.col("month_start") <= end_date),
        ["key", "month_start"],
        "full",
    )
    return joined.withColumn("is_complete_month", F.last_day("month_start") <= end_date)


def customer_growth(sales: DataFrame) -> DataFrame:
    """Return monthly counts and revenue of ``new``, ``retained``, ``reactivated`` and ``lapsed`` customers.

    A customer is lapsed if they bought in the previous month but not in the current one. If
    ``is_complete_month`` is false, the data ends mid-month and lapsed customers may be overcounted.
    """
    status = (
        F.when(F.col("now").isNull(), "lapsed")
        .when(F.col("before").isNotNull(), "retained")
        .when(F.col("is_first"), "new")
        .otherwise("reactivated")
    )
    return (
        _month_over_month(sales, "customer_id")
        .groupBy("month_start", "is_complete_month", status.alias("status"))
        .agg(
            F.count("*").alias("customers"),
            total("now.revenue").cast("double").alias("revenue"),
            total("before.revenue").cast("double").alias("previous_revenue"),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month-over-month revenue change into its components.

    Codes sold in both months contribute a ``volume_effect`` (the change in units at last month's
    average price) and a ``price_effect`` (the remainder). Codes sold in only one month are ``gained``
    or ``lost``, and ``uncoded`` is the change in sales without a stock code. If ``is_complete_month``
    is false, the data ends mid-month, so the components also reflect the missing days.
    """
    has_code = F.col("key.stock_code").isNotNull()
    current, previous = (
        F.when(has_code, F.col(f"{month}.revenue")) for month in ("now", "before")
    )
    revenue_at_previous_price = safe_divide(
        "now.units", "before.units"
    ) * previous.cast("double")
    components = {
        "previous_revenue": "before.revenue",
        "volume_effect": revenue_at_previous_price - previous.cast("double"),
        "price_effect": current.cast("double") - revenue_at_previous_price,
        "gained": F.when(previous.isNull(), current),
        "lost": F.when(current.isNull(), -previous),
        "uncoded": F.when(
            ~has_code, zero_if_null("now.revenue") - zero_if_null("before.revenue")
        ),
        "revenue": "now.revenue",
    }
    by_month = _month_over_month(sales, "stock_code").groupBy(
        "month_start", "is_complete_month"
    )
    return by_month.agg(
        *[total(expr).cast("double").alias(name) for name, expr in components.items()]
    )
