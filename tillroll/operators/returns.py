"""Analysis of product returns.

These operators take typed invoice lines and apply the product rules themselves, after aggregation
where possible, which is several times cheaper than searching every line's description.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide, units_returned, units_sold
from tillroll.functions.times import truncate_to_day, month_index, truncate_to_month
from tillroll.operators.ordering import with_preceding_aggregate
from tillroll.operators.prepare import (
    DEFAULT_RULES,
    ProductRules,
    dated_lines,
    is_return,
    product_lines,
    product_lines_without_pushdown,
    sales_lines,
)
from tillroll.schema import PRODUCT
from tillroll.sources.scratch import materialize

# Return rates are unreliable for products that sold this many units or fewer.
MIN_SOLD = 100


def return_rate(smoothing: float = 1) -> Column:
    """Compute units returned per unit sold, with ``smoothing`` added to the denominator. The rate can exceed 1."""
    return safe_divide("total_returned", F.col("total_sold") + smoothing)


def _aggregate_volumes(
    lines: DataFrame, rules: ProductRules, *period_cols: Column
) -> DataFrame:
    volumes = lines.groupBy(*PRODUCT, *period_cols).agg(
        F.sum(units_sold()).alias("total_sold"),
        F.sum(units_returned()).alias("total_returned"),
    )
    return product_lines_without_pushdown(volumes, rules)


def _compute_return_rates(
    volumes: DataFrame, min_sold: int, smoothing: float
) -> DataFrame:
    return volumes.filter(F.col("total_sold") > min_sold).withColumn(
        "return_rate", return_rate(smoothing)
    )


def product_volumes(lines: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Sum units sold and units returned per product, each defaulting to 0."""
    return _aggregate_volumes(lines, rules)


def return_rates(
    lines: DataFrame,
    min_sold: int = MIN_SOLD,
    smoothing: float = 1,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the return rate of each product that sold more than ``min_sold`` units."""
    return _compute_return_rates(product_volumes(lines, rules), min_sold, smoothing)


def return_rate_trend(
    lines: DataFrame,
    months: int = 3,
    min_sold: int = MIN_SOLD,
    smoothing: float = 1,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the rolling return rate over ``months`` calendar months for each product and month with activity."""
    monthly = _aggregate_volumes(
        dated_lines(lines), rules, truncate_to_month("invoice_ts").alias("month_start")
    )
    window = (
        Window.partitionBy(*PRODUCT)
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, 0)
    )
    rolling = monthly.withColumns(
        {name: F.sum(name).over(window) for name in ("total_sold", "total_returned")}
    )
    return _compute_return_rates(rolling, min_sold, smoothing)


def match_returns_to_sales(
    lines: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Match each product return to the customer's latest purchase of that code at or before it, if any.

    This as-of join unions sales and returns into one timeline per customer and code, then
    forward-fills the latest sale. That avoids comparing a return with multiple sales, and each
    window partition sorts only the distinct timestamps of one month.
    """
    purchase_keys = ["customer_id", "stock_code"]
    event_keys = [*purchase_keys, "invoice_ts"]
    returns = materialize(
        product_lines(lines.filter(is_return()), rules).select(
            "invoice_no", *event_keys, units_returned().alias("units")
        )
    )
    sales = dated_lines(sales_lines(lines).join(returns, purchase_keys, "left_semi"))
    events = sales.select(
        *event_keys, "invoice_no", F.lit(True).alias("is_sale")
    ).unionByName(
        returns.select(*event_keys, F.lit(False).alias("is_sale")).dropna(),
        allowMissingColumns=True,
    )
    timeline = materialize(
        events.groupBy(*event_keys, "is_sale").agg(
            F.max("invoice_no").alias("sale_invoice_no")
        )
    )
    matches = with_preceding_aggregate(
        timeline,
        "sale",
        F.max,
        F.when(
            F.col("is_sale"),
            F.struct(F.col("invoice_ts").alias("sale_ts"), "sale_invoice_no"),
        ),
        by=purchase_keys,
        period=truncate_to_month("invoice_ts"),
        order=["invoice_ts", F.desc("is_sale")],
    ).filter(~F.col("is_sale"))
    return returns.join(matches, event_keys, "left").select(
        "invoice_no",
        *purchase_keys,
        "units",
        F.col("invoice_ts").alias("return_ts"),
        "sale.sale_invoice_no",
        "sale.sale_ts",
        F.datediff("invoice_ts", "sale.sale_ts").alias("days_to_return"),
    )


def excess_returns(lines: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Find customers whose cumulative returns of a code exceeded their purchases at the end of any day.

    ``excess_units`` is the largest such deficit. These returns inflate a product's return rate and
    suggest a wrong code, a duplicate credit or fraud. Each window partition has one row per calendar day.
    """
    purchase_keys = ["customer_id", "stock_code"]
    customer_lines = lines.filter(F.col("customer_id").isNotNull())
    returned = materialize(
        product_lines(customer_lines.filter(is_return()), rules)
        .select(*purchase_keys)
        .distinct()
    )
    matched_lines = dated_lines(
        product_lines_without_pushdown(
            customer_lines.join(returned, purchase_keys, "left_semi"), rules
        )
    )
    # Materialize the few matched rows so the aggregation doesn't inherit, and thereby pin, the join's partitioning.
    daily_totals = (
        materialize(
            matched_lines.select(
                *purchase_keys, truncate_to_day("invoice_ts").alias("day"), "quantity"
            )
        )
        .groupBy(*purchase_keys, "day")
        .agg(
            F.sum(units_sold()).alias("bought"),
            F.sum(units_returned()).alias("returned"),
        )
    )
    deficit = F.sum(F.col("returned") - F.col("bought")).over(
        Window.partitionBy(*purchase_keys).orderBy("day")
    )
    return (
        daily_totals.withColumn("deficit", deficit)
        .groupBy(*purchase_keys)
        .agg(
            F.sum("bought").alias("units_bought"),
            F.sum("returned").alias("units_returned"),
            F.max("deficit").alias("excess_units"),
            F.min(F.when(F.col("deficit") > 0, F.col("day"))).alias("first_excess_day"),
        )
        .filter(F.col("excess_units") > 0)
    )
