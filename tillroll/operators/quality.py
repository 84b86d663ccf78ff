"""Data quality checks on invoice lines, to run before relying on the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null, safe_divide, total
from tillroll.functions.times import truncate_to_day, truncate_to_month
from tillroll.operators.prepare import (
    DEFAULT_RULES,
    ProductRules,
    is_product,
    is_return,
)
from tillroll.schema import INVOICE_LINE, PRODUCT


def _line_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check on typed lines, keyed by check name."""
    missing_value_checks = {
        f"missing_{name}": F.col(name).isNull() | (F.col(name) == "")
        for name in ("invoice_no", "stock_code", "description", "country")
    }
    return {
        **missing_value_checks,
        "missing_customer": F.col("customer_id").isNull(),
        "bad_date": F.col("invoice_ts").isNull(),
        "no_quantity": zero_if_null("quantity") == 0,
        "no_price": zero_if_null("unit_price") <= 0,
    }


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Count the typed lines that fail each of ten checks, in a single scan.

    In addition to the row-level checks, this counts duplicates after the first occurrence
    (``repeated_line``) and lines whose invoice number has multiple customers (``shared_invoice``).
    """
    row_checks = _line_quality_checks()
    line_counts = lines.groupBy(*INVOICE_LINE.names, "invoice_ts").agg(
        F.count("*").alias("copies")
    )
    invoices = line_counts.groupBy("invoice_no").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeated_line"),
        (F.min("customer_id") != F.max("customer_id")).alias("has_several_customers"),
        *[
            F.sum(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in row_checks.items()
        ],
    )
    is_shared = F.col("invoice_no").isNotNull() & F.col("has_several_customers")
    check_names = [*row_checks, "repeated_line", "shared_invoice"]
    return (
        invoices.withColumn("shared_invoice", F.when(is_shared, F.col("lines")))
        .agg(*[total(name).alias(name) for name in ["lines", *check_names]])
        .unpivot("lines", check_names, "check_name", "failed_lines")
        .select(
            "check_name",
            "failed_lines",
            safe_divide("failed_lines", "lines").alias("failed_share"),
        )
    )


def revenue_reconciliation(
    lines: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate all lines by month and by the reason the customer analyses include or exclude them.

    The analyses include ``product_sale`` and ``non_product_sale``; the other classes account for
    the difference from the ledger total.
    """
    line_class = (
        F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "incomplete")
        .when(is_return(), "return")
        .when((F.col("quantity") == 0) | (F.col("unit_price") <= 0), "unpaid")
        .when(F.col("customer_id").isNull(), "anonymous_sale")
        .when(is_product(rules), "product_sale")
        .otherwise("non_product_sale")
    )
    return lines.groupBy(
        truncate_to_month("invoice_ts").alias("month_start"),
        line_class.alias("line_class"),
    ).agg(
        F.count("*").alias("line_count"),
        total("line_total").cast("double").alias("amount"),
    )


def canonical_descriptions(sales: DataFrame) -> DataFrame:
    """Return the most frequent description for each stock code, breaking ties lexicographically."""
    variants = (
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy(*PRODUCT)
        .agg(F.count("*").alias("lines"))
    )
    has_description = F.col("description") != ""
    code_stats = variants.groupBy("stock_code").agg(
        F.min(
            F.when(
                has_description,
                F.struct((-F.col("lines")).alias("minus_lines"), "description"),
            )
        ).alias("chosen"),
        F.count_if(has_description).alias("variants"),
        F.sum("lines").alias("sale_count"),
    )
    return code_stats.select(
        "stock_code",
        "chosen.description",
        "variants",
        "sale_count",
        (F.col("sale_count") + zero_if_null("chosen.minus_lines")).alias("other_count"),
    )


def daily_control_totals(lines: DataFrame) -> DataFrame:
    """Return the line count, net units and net amount per invoice day, to reconcile a load with its source."""
    return lines.groupBy(truncate_to_day("invoice_ts").alias("invoice_day")).agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        total("line_total").cast("double").alias("amount"),
    )
