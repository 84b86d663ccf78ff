"""Approximate queries that scale to very long transaction histories."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates
from tillroll.queries.inputs import load_sales
from tillroll.queries.shared_sql import BASE_CTES
from tillroll.sources.results import write_result
from tillroll.sources.scratch import scratch_path


def approx_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute RFM scores from approximate quantiles. Tied values always receive the same score."""
    return estimates.approx_rfm_scores(load_sales(spark, tables))


def approx_peak_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate order counts by weekday, by hour and by both."""
    return estimates.approx_peak_orders(load_sales(spark, tables))


def approx_active_customers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate active customers over the trailing 1, 30 and 90 days."""
    sketches_df = estimates.daily_customer_sketches(load_sales(spark, tables))
    stored_df = write_result(
        sketches_df,
        output or scratch_path(spark, "sketches"),
        "daily_customer_sketches",
    )
    return estimates.active_customers(stored_df)


def approx_value_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of order value, lifetime value and cadence, for choosing chart ranges."""
    return estimates.approx_value_percentiles(load_sales(spark, tables))


def approx_top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find product pairs with a minimum support of 1 in 500 baskets, without counting every pair."""
    return estimates.frequent_pairs(load_sales(spark, tables))


APPROX_TOP_PAIRS_SQL = f"""{BASE_CTES}
SELECT stock_code AS item_a_code, other_code AS item_b_code, purchase_count AS approx_count
FROM code_pairs
WHERE stock_code < other_code AND 500 * purchase_count >= (SELECT count(DISTINCT invoice_no) FROM baskets)"""
