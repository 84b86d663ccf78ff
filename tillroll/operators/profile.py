"""Denormalized customer profiles for marketing, with one row per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    as_double,
    zero_if_null,
    safe_divide,
    units_returned,
)
from tillroll.operators.ordering import top_per_group
from tillroll.operators.prepare import (
    DEFAULT_RULES,
    ProductRules,
    is_return,
    product_lines,
    sales_lines,
)
from tillroll.operators.rfm import segmented_totals


def _top_value_per_customer(sales: DataFrame, column: str, metric: Column) -> DataFrame:
    """Return each customer's non-null ``column`` value with the highest aggregate ``metric``.

    Ties are broken by ``column`` in ascending order.
    """
    candidates = (
        sales.filter(F.col(column).isNotNull())
        .groupBy("customer_id", column)
        .agg(metric.alias("merit"))
    )
    return top_per_group(
        candidates, 1, [F.desc("merit"), column], ["customer_id"]
    ).select("customer_id", column)


def customer_profile(
    lines: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's segment, value, cadence, latest country, top product and returns from typed lines."""
    sales = sales_lines(lines)
    return_totals = (
        product_lines(lines.filter(is_return()), rules)
        .groupBy("customer_id")
        .agg(F.sum(units_returned()).alias("units_returned"))
    )
    return (
        segmented_totals(sales)
        .join(
            _top_value_per_customer(sales, "country", F.max("invoice_ts")),
            "customer_id",
            "left",
        )
        .join(
            _top_value_per_customer(sales, "stock_code", F.sum("quantity")),
            "customer_id",
            "left",
        )
        .join(return_totals, "customer_id", "left")
        .select(
            "customer_id",
            "recency",
            "frequency",
            as_double("monetary"),
            "rfm_segment",
            safe_divide("monetary", "frequency").alias("aov"),
            "avg_cadence_days",
            "country",
            F.col("stock_code").alias("top_stock_code"),
            zero_if_null("units_returned").alias("units_returned"),
        )
    )
