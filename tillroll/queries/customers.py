"""Queries for customer segmentation, value and purchase cadence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import as_double
from tillroll.operators import cadence, profile, rfm, value
from tillroll.operators.prepare import product_lines
from tillroll.queries import shared_sql
from tillroll.queries.inputs import load_lines, load_sales, publish_result
from tillroll.queries.shared_sql import BASE_CTES


def snapshot_time(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest sale timestamp, used as the reference point for recency."""
    return rfm.snapshot_time(load_sales(spark, tables))


SNAPSHOT_TIME_SQL = f"{BASE_CTES} SELECT max(invoice_ts) AS snapshot_ts FROM sales"


def rfm_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, without scores."""
    metrics_df = rfm.rfm_metrics(load_sales(spark, tables))
    return metrics_df.select(
        "customer_id", "recency", "frequency", as_double("monetary")
    )


RFM_METRICS_SQL = f"{BASE_CTES} SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary FROM customers"


def rfm_metrics_as_of(
    spark: SparkSession, tables: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Compute point-in-time RFM metrics at the end of the ``as_of`` date."""
    return rfm.rfm_metrics(load_sales(spark, tables), as_of).withColumn(
        "monetary", as_double("monetary")
    )


RFM_METRICS_AS_OF_SQL = f"""{BASE_CTES}
SELECT customer_id, max(invoice_ts) AS last_purchase, (DATE '2024-06-30' - last_purchase::DATE)::INT AS recency,
    count(DISTINCT invoice_no) AS frequency, sum(line_total)::DOUBLE AS monetary,
    max(max(invoice_ts)) OVER () AS snapshot_ts
FROM sales WHERE invoice_ts::DATE <= DATE '2024-06-30' GROUP BY customer_id"""


def rfm_scores(spark: SparkSession, tables: str, num_buckets: int = 5) -> DataFrame:
    """Return only the three RFM scores per customer, on a scale from 1 to ``num_buckets``."""
    return rfm.rfm_scores(
        rfm.rfm_metrics(load_sales(spark, tables)), num_buckets
    ).select("customer_id", *rfm.SCORES)


RFM_SCORES_SQL = (
    f"{BASE_CTES} SELECT customer_id, r_score, f_score, m_score FROM segments"
)


def rfm_segmentation(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score each customer by recency, frequency and monetary quintile, and write the segments."""
    return publish_result(
        rfm.rfm_segmentation(load_sales(spark, tables)),
        "rfm_segmentation",
        output,
        single_file,
    )


RFM_SEGMENTATION_SQL = f"{BASE_CTES} SELECT * EXCLUDE (last_purchase) REPLACE (monetary::DOUBLE AS monetary) FROM segments"


def rfm_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Compute RFM scores within each country, so the domestic market doesn't dominate the quintile boundaries."""
    return rfm.rfm_segmentation(load_sales(spark, tables), by=["country"]).drop(
        "rfm_segment", "rfm_score_sum"
    )


RFM_BY_COUNTRY_SQL = f"""{BASE_CTES}, metrics AS (
    SELECT country, customer_id, (max(max(invoice_ts)) OVER ()::DATE - max(invoice_ts)::DATE)::INT AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
    FROM sales GROUP BY country, customer_id
)
SELECT * REPLACE (monetary::DOUBLE AS monetary)
FROM (SELECT *, {shared_sql.rfm_scores_sql("PARTITION BY country")} FROM metrics)"""


def rfm_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Count quarter-over-quarter customer transitions between RFM score sums."""
    return rfm.rfm_migration(load_sales(spark, tables))


RFM_MIGRATION_SQL = f"""{BASE_CTES}, metrics AS (
    SELECT quarter_start, customer_id, quarter_start - max(invoice_ts)::DATE AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
    FROM (SELECT DISTINCT date_trunc('quarter', invoice_ts)::DATE AS quarter_start FROM dated_sales)
    JOIN dated_sales ON invoice_ts < quarter_start + INTERVAL 3 MONTHS
    GROUP BY quarter_start, customer_id
), moves AS (
    SELECT quarter_start, r_score + f_score + m_score AS to_score_sum,
        lag(to_score_sum) OVER (PARTITION BY customer_id ORDER BY quarter_start) AS from_score_sum
    FROM (SELECT *, {shared_sql.rfm_scores_sql("PARTITION BY quarter_start")} FROM metrics)
)
SELECT quarter_start, from_score_sum, to_score_sum, count(*) AS customers FROM moves GROUP BY ALL"""


def segment_value_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize revenue and purchase cadence per RFM segment."""
    return rfm.segment_value_summary(load_sales(spark, tables))


SEGMENT_VALUE_SUMMARY_SQL = f"""{BASE_CTES}
SELECT rfm_segment, count(*) AS customers, sum(frequency)::BIGINT AS total_orders, sum(monetary)::DOUBLE AS revenue,
    revenue / (SELECT sum(line_total)::DOUBLE FROM sales) AS revenue_share,
    revenue / nullif(total_orders, 0) AS aov, avg(avg_cadence_days) AS mean_cadence_days
FROM segments LEFT JOIN cadences USING (customer_id) GROUP BY rfm_segment"""


def aov_clv_summary(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compute and write lifetime value, order count and average order value per customer and country."""
    return publish_result(
        value.aov_clv_summary(load_sales(spark, tables)),
        "aov_clv_summary",
        output,
        single_file,
    )


AOV_CLV_SUMMARY_SQL = f"{BASE_CTES} FROM customer_values"


def order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per order with its timestamp, basket size and value."""
    return value.order_summary(load_sales(spark, tables))


ORDER_SUMMARY_SQL = f"""{BASE_CTES}
SELECT invoice_no, customer_id, min(invoice_ts) AS order_ts, count(*) AS line_count,
    count(DISTINCT (stock_code, description)) AS basket_items, sum(quantity)::BIGINT AS units,
    sum(line_total)::DOUBLE AS order_value
FROM sales WHERE invoice_no IS NOT NULL GROUP BY ALL"""


def net_customer_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each customer's product spend net of refunds, which gross lifetime value ignores."""
    return value.net_customer_value(product_lines(load_lines(spark, tables)))


NET_CUSTOMER_VALUE_SQL = f"""{BASE_CTES}
SELECT customer_id, coalesce(sum(line_total) FILTER (quantity > 0), 0)::DOUBLE AS gross_value,
    coalesce(-sum(line_total) FILTER (quantity < 0), 0)::DOUBLE AS refunded_value,
    sum(line_total)::DOUBLE AS net_value, refunded_value / nullif(gross_value, 0) AS refund_share
FROM products WHERE customer_id IS NOT NULL AND unit_price > 0 AND quantity <> 0 GROUP BY customer_id"""


def customer_value_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all customers by lifetime value, with their cumulative revenue share."""
    return value.value_concentration(load_sales(spark, tables))


CUSTOMER_VALUE_CONCENTRATION_SQL = f"""{BASE_CTES}
SELECT customer_id, monetary::DOUBLE AS clv, row_number() OVER by_value AS place,
    row_number() OVER by_value / count(*) OVER () AS customer_share,
    (sum(monetary) OVER by_value)::DOUBLE / (sum(monetary) OVER ())::DOUBLE AS revenue_share
FROM customers WINDOW by_value AS (ORDER BY monetary DESC, customer_id)"""


def cohort_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention and cumulative customer value by first-purchase month."""
    return value.cohort_value(load_sales(spark, tables))


COHORT_VALUE_SQL = f"""{BASE_CTES}, members AS (
    SELECT customer_id, date_trunc('month', min(invoice_ts))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated_sales GROUP BY customer_id
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_ts::DATE)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, sum(line_total) AS spent
    FROM dated_sales JOIN members USING (customer_id) GROUP BY ALL
)
SELECT * EXCLUDE (spent), active_customers / cohort_size AS retention, spent::DOUBLE AS revenue,
    (sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS cumulative_clv
FROM cells"""


def monthly_country_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate revenue, orders, customers and average order value by month and country, with subtotals."""
    return value.monthly_country_rollup(load_sales(spark, tables))


MONTHLY_COUNTRY_ROLLUP_SQL = f"""{BASE_CTES}
SELECT ['month_country', 'month', 'country', 'total'][grouping(month_start, country) + 1] AS grain,
    month_start, country, sum(line_total)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS customers, revenue / nullif(total_orders, 0) AS aov
FROM (SELECT *, date_trunc('month', invoice_ts)::DATE AS month_start FROM sales)
GROUP BY CUBE (month_start, country) HAVING count(*) > 0"""


def purchase_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intervals between each customer's consecutive purchases."""
    return cadence.purchase_gaps(load_sales(spark, tables))


PURCHASE_GAPS_SQL = f"{BASE_CTES} FROM gaps"


def purchase_cadence(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compute and write the mean number of days between purchases for each repeat customer."""
    return publish_result(
        cadence.purchase_cadence(load_sales(spark, tables)),
        "purchase_cadence",
        output,
        single_file,
    )


PURCHASE_CADENCE_SQL = f"{BASE_CTES} FROM cadences"


def repurchase_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Kaplan-Meier repurchase curves by purchase number (capped at 5), including right-censored customers."""
    return cadence.repurchase_survival(load_sales(spark, tables))


REPURCHASE_SURVIVAL_SQL = f"""{BASE_CTES}, waits AS (
    SELECT least(row_number() OVER history, 5)::INT AS purchase_no, lead(day) OVER history AS next_day,
        (coalesce(next_day, max(day) OVER ()) - day)::INT AS days
    FROM (SELECT DISTINCT customer_id, invoice_ts::DATE AS day FROM dated_sales)
    WINDOW history AS (PARTITION BY customer_id ORDER BY day)
), ends AS (
    SELECT purchase_no, days, count(next_day) AS bought_again, count(*) - count(next_day) AS still_waiting,
        (SELECT count(*) FROM waits w WHERE w.purchase_no = waits.purchase_no AND w.days >= waits.days) AS at_risk
    FROM waits GROUP BY purchase_no, days
)
SELECT *, 1 - product(1 - bought_again / at_risk) OVER (PARTITION BY purchase_no ORDER BY days) AS share_back
FROM ends"""


def overdue_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Return repeat customers who have been inactive for more than twice their average purchase interval."""
    return cadence.overdue_customers(load_sales(spark, tables))


OVERDUE_CUSTOMERS_SQL = f"""{BASE_CTES}
SELECT customer_id, last_purchase, recency, avg_cadence_days, recency / avg_cadence_days AS overdue_ratio,
    sum(line_total)::DOUBLE AS monetary
FROM customers JOIN cadences USING (customer_id) JOIN dated_sales USING (customer_id)
WHERE avg_cadence_days > 0 AND recency > 2 * avg_cadence_days GROUP BY ALL"""


def customer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Build one wide row per customer with segment, value, cadence, country, top product and returns."""
    return profile.customer_profile(load_lines(spark, tables))


CUSTOMER_PROFILE_SQL = f"""{BASE_CTES}, countries AS (
    SELECT customer_id, first(country ORDER BY invoice_ts DESC NULLS LAST, country) AS country
    FROM sales WHERE country IS NOT NULL GROUP BY customer_id
), favourites AS (
    SELECT customer_id, stock_code AS top_stock_code FROM sales WHERE stock_code IS NOT NULL
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, stock_code) = 1
), returned AS (SELECT customer_id, -sum(quantity) AS units FROM products WHERE quantity < 0 GROUP BY customer_id)
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, rfm_segment,
    monetary::DOUBLE / nullif(frequency, 0) AS aov, avg_cadence_days, country, top_stock_code,
    coalesce(units, 0)::BIGINT AS units_returned
FROM segments LEFT JOIN cadences USING (customer_id) LEFT JOIN countries USING (customer_id)
    LEFT JOIN favourites USING (customer_id) LEFT JOIN returned USING (customer_id)"""
