"""Queries for order volume by hour and weekday."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import activity
from tillroll.queries.inputs import load_sales, publish_result
from tillroll.queries.shared_sql import BASE_CTES


def peak_purchase_hours(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compute and write order counts by hour of day."""
    hourly_orders_df = activity.peak_purchase_hours(load_sales(spark, tables))
    return publish_result(hourly_orders_df, "peak_purchase_hours", output, single_file)


PEAK_PURCHASE_HOURS_SQL = f"{BASE_CTES} FROM hours"


def peak_purchase_days(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compute and write order counts by day of week."""
    weekday_orders_df = activity.peak_purchase_days(load_sales(spark, tables))
    return publish_result(weekday_orders_df, "peak_purchase_days", output, single_file)


PEAK_PURCHASE_DAYS_SQL = f"{BASE_CTES} FROM weekdays"


def peak_slots_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each country's weekday-hour slots by order count, for campaign scheduling and staffing."""
    return activity.peak_slots_by_country(load_sales(spark, tables))


PEAK_SLOTS_BY_COUNTRY_SQL = f"""{BASE_CTES}, slots AS (
    SELECT country, (dayofweek(invoice_ts) + 1)::INT AS day_of_week, hour(invoice_ts)::INT AS hour,
        count(DISTINCT invoice_no) AS total_orders
    FROM dated_sales WHERE invoice_no IS NOT NULL GROUP BY ALL
)
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY country) AS order_share,
    row_number() OVER (PARTITION BY country ORDER BY total_orders DESC, day_of_week, hour)::INT AS place
FROM slots"""
