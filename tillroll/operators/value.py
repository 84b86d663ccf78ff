"""Customer and order value metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, mean_gap_days, safe_divide, total
from tillroll.functions.times import month_index, truncate_to_month
from tillroll.operators.ordering import with_running_share
from tillroll.operators.prepare import dated_lines, is_return
from tillroll.schema import PRODUCT


def customer_totals(
    sales_df: DataFrame, group_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency``, exact ``monetary`` and ``avg_cadence_days`` per customer.

    Spark prunes any aggregates the caller does not select. Distinct invoices and timestamps are
    shuffled by both customer and value, which mitigates skew from customers with very many lines.
    """
    return sales_df.groupBy(*group_cols).agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_total").alias("monetary"),
        mean_gap_days(
            F.min("invoice_ts"), F.max("invoice_ts"), F.count_distinct("invoice_ts")
        ).alias("avg_cadence_days"),
    )


def aov_clv_summary(
    sales_df: DataFrame, group_cols: Sequence[str] = ("customer_id", "country")
) -> DataFrame:
    """Compute lifetime value (gross, including fees), distinct order count and average order value."""
    return customer_totals(sales_df, group_cols).select(
        *group_cols,
        F.col("monetary").cast("double").alias("clv"),
        F.col("frequency").alias("total_orders"),
        safe_divide("monetary", "frequency").alias("aov"),
    )


def order_summary(sales_df: DataFrame) -> DataFrame:
    """Return one row per invoice and customer, with the order timestamp, basket size and value."""
    order_items_df = (
        sales_df.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "customer_id", *PRODUCT)
        .agg(
            F.min("invoice_ts").alias("order_ts"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("order_value"),
        )
    )
    return order_items_df.groupBy("invoice_no", "customer_id").agg(
        F.min("order_ts").alias("order_ts"),
        F.sum("line_count").alias("line_count"),
        F.count("*").alias("basket_items"),
        F.sum("units").alias("units"),
        F.sum("order_value").cast("double").alias("order_value"),
    )


def net_customer_value(product_lines_df: DataFrame) -> DataFrame:
    """Compute gross, refunded and net product spend per customer."""
    valid_df = product_lines_df.filter(
        F.col("customer_id").isNotNull()
        & (F.col("unit_price") > 0)
        & (F.col("quantity") != 0)
    )
    totals_df = valid_df.groupBy("customer_id").agg(
        total(F.when(~is_return(), F.col("line_total"))).alias("gross_value"),
        total(F.when(is_return(), -F.col("line_total"))).alias("refunded_value"),
        F.sum("line_total").alias("net_value"),
    )
    return totals_df.select(
        "customer_id",
        *map(as_double, ["gross_value", "refunded_value", "net_value"]),
        safe_divide("refunded_value", "gross_value").alias("refund_share"),
    )


def value_concentration(sales_df: DataFrame) -> DataFrame:
    """Rank all customers by descending lifetime value, with cumulative customer and revenue shares."""
    clv_df = customer_totals(sales_df).select(
        "customer_id", F.col("monetary").alias("clv")
    )
    return with_running_share(clv_df, "clv", "customer_id").select(
        "customer_id",
        as_double("clv"),
        F.col("position").alias("place"),
        safe_divide("position", "population").alias("customer_share"),
        F.col("share_so_far").alias("revenue_share"),
    )


def cohort_value(sales_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per customer, by first-purchase month and cohort age in months.

    Both windows process at most one row per calendar month in each partition.
    """
    customer_months_df = (
        dated_lines(sales_df)
        .groupBy("customer_id", truncate_to_month("invoice_ts").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_months_df = customer_months_df.groupBy(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    cumulative_df = cohort_months_df.withColumns(
        {
            "cohort_size": F.first("active_customers").over(window),
            "revenue_so_far": F.sum("revenue").over(window),
        }
    )
    return cumulative_df.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        as_double("revenue"),
        safe_divide("revenue_so_far", "cohort_size").alias("cumulative_clv"),
    )


def monthly_country_rollup(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, customers and AOV by month and country, with subtotals and a grand total.

    A cube replicates its input for every grouping set and distinct count, so lines are pre-aggregated to orders.
    """
    orders_df = sales_df.groupBy(
        truncate_to_month("invoice_ts").alias("month_start"),
        "country",
        "invoice_no",
        "customer_id",
    ).agg(F.sum("line_total").alias("revenue"))
    cube_df = orders_df.cube("month_start", "country").agg(
        F.get(
            F.lit(["month_country", "month", "country", "total"]),
            F.grouping_id().cast("int"),
        ).alias("grain"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return cube_df.select(
        "grain",
        "month_start",
        "country",
        "revenue",
        "total_orders",
        "customers",
        safe_divide("revenue", "total_orders").alias("aov"),
    )
