"""Queries for revenue composition and growth drivers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment, growth
from tillroll.operators.prepare import product_lines
from tillroll.queries.inputs import load_sales
from tillroll.queries.shared_sql import BASE_CTES, IS_PRODUCT


def _month_over_month_sql(key: str) -> str:
    return f"""{BASE_CTES}, months AS (
    SELECT {key}, date_trunc('month', invoice_ts)::DATE AS month_start, sum(line_total) AS now, sum(quantity) AS units,
        min(month_start) OVER (PARTITION BY {key}) AS first_month
    FROM dated_sales GROUP BY {key}, month_start
), shifted AS (
    SELECT {key}, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, now AS earlier, units AS earlier_units
    FROM months
), compared AS (
    SELECT coalesce(m.{key}, s.{key}) IS NOT NULL AS has_key, coalesce(m.month_start, s.month_start) AS month_start,
        first_month, now, units, earlier, earlier_units, (SELECT max(invoice_ts)::DATE FROM dated_sales) AS last_sale
    FROM months m FULL JOIN shifted s ON m.{key} IS NOT DISTINCT FROM s.{key} AND m.month_start = s.month_start
), begun AS (
    SELECT *, last_day(month_start) <= last_sale AS is_complete_month FROM compared WHERE month_start <= last_sale
)"""


def customer_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with their revenue."""
    return growth.customer_growth(load_sales(spark, tables))


CUSTOMER_GROWTH_SQL = f"""{_month_over_month_sql("customer_id")}
SELECT month_start, is_complete_month,
    CASE WHEN month_start = first_month THEN 'new' WHEN earlier IS NULL THEN 'reactivated'
        WHEN now IS NULL THEN 'lapsed' ELSE 'retained' END AS status,
    count(*) AS customers, coalesce(sum(now), 0)::DOUBLE AS revenue,
    coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue
FROM begun GROUP BY ALL"""


def revenue_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price, products gained and lost, and uncoded sales."""
    return growth.revenue_bridge(load_sales(spark, tables))


REVENUE_BRIDGE_SQL = f"""{_month_over_month_sql("stock_code")}
SELECT month_start, is_complete_month, coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(units / earlier_units * earlier::DOUBLE - earlier::DOUBLE) FILTER (has_key), 0) AS volume_effect,
    coalesce(sum(now::DOUBLE - units / earlier_units * earlier::DOUBLE) FILTER (has_key), 0) AS price_effect,
    coalesce(sum(now) FILTER (has_key AND earlier IS NULL), 0)::DOUBLE AS gained,
    coalesce(-sum(earlier) FILTER (has_key AND now IS NULL), 0)::DOUBLE AS lost,
    coalesce(sum(coalesce(now, 0) - coalesce(earlier, 0)) FILTER (NOT has_key), 0)::DOUBLE AS uncoded,
    coalesce(sum(now), 0)::DOUBLE AS revenue
FROM begun GROUP BY ALL"""


def product_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify products by revenue (ABC) and demand variability (XYZ), excluding non-product lines."""
    return assortment.product_classes(product_lines(load_sales(spark, tables)))


PRODUCT_CLASSES_SQL = f"""{BASE_CTES}, months AS (
    SELECT stock_code, year(invoice_ts) * 12 + month(invoice_ts) AS month, sum(line_total) AS spent,
        sum(quantity) AS units
    FROM dated_sales WHERE {IS_PRODUCT} GROUP BY ALL
), history AS (
    SELECT max(invoice_ts)::DATE + 1 AS day_after FROM dated_sales WHERE {IS_PRODUCT}
), calendar AS (
    SELECT stock_code, unnest(generate_series(min(month), (SELECT max(month) FROM months))) AS month
    FROM months GROUP BY stock_code
), demand AS (
    SELECT stock_code, spent,
        if(month < (SELECT year(day_after) * 12 + month(day_after) FROM history), coalesce(units, 0), NULL) AS sold
    FROM calendar LEFT JOIN months USING (stock_code, month)
), codes AS (
    SELECT stock_code, sum(spent) AS spent, stddev_pop(sold) / avg(sold) AS variation,
        count(sold) * sum(sold * sold) AS squares, sum(sold) * sum(sold) AS squared_sum
    FROM demand GROUP BY stock_code
), ranked AS (
    SELECT *, row_number() OVER by_revenue AS place, sum(spent) OVER by_revenue AS so_far,
        (sum(spent) OVER ())::DOUBLE AS everything, (so_far - spent)::DOUBLE / everything AS share_before
    FROM codes WINDOW by_revenue AS (ORDER BY spent DESC, stock_code)
)
SELECT stock_code, place, spent::DOUBLE AS revenue, so_far::DOUBLE / everything AS revenue_share,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class, variation,
    CASE WHEN 4 * squares <= 5 * squared_sum THEN 'X' WHEN squares <= 2 * squared_sum THEN 'Y'
        WHEN squares > 0 THEN 'Z' END AS xyz_class
FROM ranked"""
