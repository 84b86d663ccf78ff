"""Order activity by hour and weekday. An invoice whose lines span two hours or days is counted in both."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.operators.prepare import dated_lines


def hour_slot() -> Column:
    """Extract the invoice ``hour``, from 0 to 23."""
    return F.hour("invoice_ts").alias("hour")


def weekday_slot() -> Column:
    """Extract the invoice ``day_of_week``, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek("invoice_ts").alias("day_of_week")


def _count_orders_by(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count distinct invoices per group. The shuffle key includes the invoice, so low cardinality is no bottleneck."""
    return sales.groupBy(*group_cols).agg(
        F.count_distinct("invoice_no").alias("total_orders")
    )


def peak_purchase_hours(sales: DataFrame) -> DataFrame:
    """Count orders per hour of the day. Sales without a timestamp are grouped under null."""
    return _count_orders_by(sales, hour_slot())


def peak_purchase_days(sales: DataFrame) -> DataFrame:
    """Count orders per day of the week. Sales without a timestamp are grouped under null."""
    return _count_orders_by(sales, weekday_slot())


def peak_slots_by_country(sales: DataFrame) -> DataFrame:
    """Rank each country's weekday-hour slots (up to 168) by order count and add their share of its orders."""
    orders = dated_lines(sales.filter(F.col("invoice_no").isNotNull()))
    country_window = Window.partitionBy("country")
    return _count_orders_by(orders, "country", weekday_slot(), hour_slot()).withColumns(
        {
            "order_share": safe_divide(
                "total_orders", F.sum("total_orders").over(country_window)
            ),
            "place": F.row_number().over(
                country_window.orderBy(F.desc("total_orders"), "day_of_week", "hour")
            ),
        }
    )
