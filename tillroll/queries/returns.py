"""Queries that analyse product returns."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import returns
from tillroll.operators.rule_tables import exclude_by_rule_table
from tillroll.queries.inputs import load, load_history, load_lines, publish_result
from tillroll.queries.quality import RULE_MATCHES
from tillroll.queries.shared_sql import BASE_CTES, VOLUMES


def product_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute units sold and returned per product, including low-volume products."""
    return returns.product_volumes(load_history(spark, tables))


PRODUCT_VOLUMES_SQL = f"{BASE_CTES} FROM volumes"


def return_rates(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the return rate of each product above the sales volume threshold."""
    return publish_result(
        returns.return_rates(load_history(spark, tables)),
        "return_rates",
        output,
        single_file,
    )


RETURN_RATES_SQL = f"{BASE_CTES} FROM rates"


def return_rates_custom_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Compute return rates, omitting products that match a custom exclusion rule."""
    rates_df = returns.return_rates(load_history(spark, tables))
    return exclude_by_rule_table(rates_df, load(spark, tables, "exclusion_rules"))


RETURN_RATES_CUSTOM_RULES_SQL = f"{BASE_CTES} FROM rates WHERE NOT EXISTS (FROM exclusion_rules WHERE {RULE_MATCHES})"


def return_rate_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each product's rolling three-month return rate to detect problems early."""
    return returns.return_rate_trend(load_lines(spark, tables))


RETURN_RATE_TREND_SQL = f"""{BASE_CTES}, months AS (
    SELECT DISTINCT stock_code, description, date_trunc('month', invoice_ts)::DATE AS month_start FROM products
)
SELECT stock_code, description, month_start, {VOLUMES}, total_returned / (total_sold + 1) AS return_rate
FROM months JOIN products USING (stock_code, description)
WHERE date_diff('month', invoice_ts::DATE, month_start) BETWEEN 0 AND 2
GROUP BY stock_code, description, month_start HAVING total_sold > 100"""


def returns_matched_to_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Match each product return to its most likely original sale with an as-of join."""
    return returns.match_returns_to_sales(load_lines(spark, tables))


RETURNS_MATCHED_TO_SALES_SQL = f"""{BASE_CTES}
SELECT back.invoice_no, back.customer_id, back.stock_code, -back.quantity::BIGINT AS units,
    back.invoice_ts AS return_ts, sale.invoice_no AS sale_invoice_no, sale.invoice_ts AS sale_ts,
    (return_ts::DATE - sale_ts::DATE)::INT AS days_to_return
FROM (SELECT *, row_number() OVER () AS line FROM products WHERE quantity < 0) back
LEFT JOIN sales sale
    ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code AND sale.invoice_ts <= back.invoice_ts
QUALIFY row_number() OVER (PARTITION BY line ORDER BY sale.invoice_ts DESC, sale.invoice_no DESC NULLS LAST) = 1"""


def excess_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Find customers who returned more of a product than they had bought, which inflates its return rate."""
    return returns.excess_returns(load_lines(spark, tables))


EXCESS_RETURNS_SQL = f"""{BASE_CTES}, balances AS (
    SELECT *, -sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts::DATE) AS deficit
    FROM products WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
)
SELECT customer_id, stock_code, sum(greatest(quantity, 0))::BIGINT AS units_bought,
    -sum(least(quantity, 0))::BIGINT AS units_returned, max(deficit)::BIGINT AS excess_units,
    min(invoice_ts::DATE) FILTER (deficit > 0) AS first_excess_day
FROM balances GROUP BY ALL HAVING excess_units > 0"""
