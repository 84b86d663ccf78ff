"""Streaming jobs that process all available data in a source table and then stop.

A later call with the same ``output`` resumes the stream and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.inputs import table_path
from tillroll.queries.shared_sql import (
    BASE_CTES,
    CURRENT_FEED,
    base_ctes_sql,
    invoice_time_sql,
)
from tillroll.sources.scratch import scratch_path
from tillroll.streaming import feed, sales
from tillroll.streaming.runner import LiveResult


def _run_until_caught_up(
    result: LiveResult, spark: SparkSession, source_path: str, output: str | None
) -> DataFrame:
    return result.follow(spark, source_path, output or scratch_path(spark, "stream"))


def stream_hourly_orders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly order counts and revenue, updating them for late-arriving lines."""
    return _run_until_caught_up(
        sales.HOURLY_ORDERS, spark, table_path(tables, "invoice_lines"), output
    )


STREAM_HOURLY_ORDERS_SQL = f"""{BASE_CTES}
SELECT date_trunc('hour', invoice_ts) AS hour_start, count(DISTINCT invoice_no) AS total_orders,
    sum(line_total)::DOUBLE AS revenue
FROM dated_sales GROUP BY ALL"""


def stream_customer_metrics(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each customer's last purchase time, frequency, spend and cadence."""
    return _run_until_caught_up(
        sales.CUSTOMER_METRICS, spark, table_path(tables, "invoice_lines"), output
    )


STREAM_CUSTOMER_METRICS_SQL = f"""{BASE_CTES}
SELECT customer_id, last_purchase, frequency, monetary::DOUBLE AS monetary, avg_cadence_days
FROM customers LEFT JOIN cadences USING (customer_id)"""


def stream_product_pairs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update co-purchase counts as lines arrive, without waiting for complete invoices."""
    return _run_until_caught_up(
        sales.PRODUCT_PAIRS, spark, table_path(tables, "invoice_lines"), output
    )


STREAM_PRODUCT_PAIRS_SQL = f"""{BASE_CTES}
SELECT stock_code AS item_a_code, other_code AS item_b_code, purchase_count
FROM code_pairs WHERE stock_code < other_code"""


def stream_quick_returns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for returns within 24 hours of the sale, which are usually cancelled orders."""
    return _run_until_caught_up(
        sales.QUICK_RETURNS, spark, table_path(tables, "invoice_lines"), output
    )


STREAM_QUICK_RETURNS_SQL = f"""{BASE_CTES}
SELECT DISTINCT customer_id, stock_code, back.invoice_ts AS return_ts
FROM typed back JOIN sales USING (customer_id, stock_code)
WHERE back.quantity < 0 AND sales.invoice_ts BETWEEN back.invoice_ts - INTERVAL 24 HOURS AND back.invoice_ts"""


def stream_return_rates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain return rates from a feed in which lines can be resent, corrected or voided."""
    return _run_until_caught_up(
        feed.live_return_rates(), spark, table_path(tables, "invoice_feed"), output
    )


STREAM_RETURN_RATES_SQL = f"""{base_ctes_sql(CURRENT_FEED)}
SELECT *, total_returned / (total_sold + 1) AS return_rate, total_sold > 100 AS well_sold FROM volumes"""


def stream_feed_lateness(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of new, resent, late and undated feed lines."""
    return _run_until_caught_up(
        feed.live_feed_lateness(), spark, table_path(tables, "invoice_feed"), output
    )


STREAM_FEED_LATENESS_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS deliveries, count(*) FILTER (is_first) AS new_lines,
    count(*) FILTER (NOT is_first) AS resent,
    count(*) FILTER (is_first AND received_at > invoice_ts + INTERVAL 1 HOUR) AS late_lines,
    count(*) FILTER (is_first AND invoice_ts IS NULL) AS undated_lines
FROM (
    SELECT received_at, {invoice_time_sql("invoice_date")} AS invoice_ts,
        row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1 AS is_first
    FROM invoice_feed
)
GROUP BY ALL"""
