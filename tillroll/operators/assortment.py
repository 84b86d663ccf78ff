"""ABC/XYZ classification of products by revenue contribution and demand variability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, safe_divide
from tillroll.functions.times import truncate_to_day, month_index
from tillroll.operators.ordering import with_running_share
from tillroll.operators.prepare import dated_lines
from tillroll.sources.scratch import materialize


def product_classes(
    sales: DataFrame,
    abc_cutoffs: tuple[float, float] = (0.8, 0.95),
    xyz_cutoffs: tuple[float, float] = (0.5, 1.0),
) -> DataFrame:
    """Assign ABC and XYZ inventory classes to every stock code with dated sales.

    ``A`` codes are the best sellers needed to reach the first cumulative revenue share in
    ``abc_cutoffs``, and ``B`` codes the second. ``variation`` is the coefficient of variation of
    monthly units, from a code's first month to the last complete month; ``xyz_cutoffs`` holds its
    inclusive upper bounds for ``X`` and ``Y``. ``variation`` and ``xyz_class`` are null for codes
    first sold in an incomplete final month.
    """
    monthly_sales = materialize(
        dated_lines(sales.filter(F.col("stock_code").isNotNull()))
        .groupBy("stock_code", month_index("invoice_ts").alias("month"))
        .agg(
            F.sum("line_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.date_add(F.max(truncate_to_day("invoice_ts")), 1).alias("day_after"),
        )
    )
    open_month = F.lit(monthly_sales.agg(F.max(month_index("day_after"))).first()[0])
    units = F.when(F.col("month") < open_month, F.col("units"))
    moment_ratio = safe_divide(F.sum(F.pow(units, 2)), F.pow(F.sum(units), 2)) * (
        open_month - F.min("month")
    )
    product_stats = monthly_sales.groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue"),
        F.sqrt(moment_ratio - F.least(moment_ratio, F.lit(1.0))).alias("variation"),
    )
    prior_share = F.col("share_before")
    variation = F.col("variation")
    xyz_class = (
        F.when(variation <= xyz_cutoffs[0], "X")
        .when(variation <= xyz_cutoffs[1], "Y")
        .when(variation > 0, "Z")
    )
    return with_running_share(product_stats, "revenue", "stock_code").select(
        "stock_code",
        F.col("position").alias("place"),
        as_double("revenue"),
        F.col("share_so_far").alias("revenue_share"),
        F.when(prior_share < abc_cutoffs[0], "A")
        .when(prior_share < abc_cutoffs[1], "B")
        .otherwise("C")
        .alias("abc_class"),
        variation,
        xyz_class.alias("xyz_class"),
    )
