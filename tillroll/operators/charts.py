"""Ranked and labelled bar chart data, computed from result tables of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import percent_label, stacked_pair_label
from tillroll.functions.measures import total
from tillroll.operators.ordering import top_rows
from tillroll.operators.returns import MIN_SOLD
from tillroll.schema import PRODUCT

# Weekdays in chart order, with their day_of_week number.
WEEKDAYS = {"Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7, "Sun": 1}

# Possible key columns of a stored pair, in tie-break order.
_PAIR_KEYS = (
    "item_a",
    "item_a_code",
    "item_a_desc",
    "item_b",
    "item_b_code",
    "item_b_desc",
)


def top_segments(rfm: DataFrame, k: int = 15, by: str = "rfm_segment") -> DataFrame:
    """Return the top ``k`` segments by customer count; ``by`` may also be ``rfm_score_sum``."""
    segment_sizes = rfm.groupBy(by).agg(F.count("*").alias("customers"))
    return top_rows(segment_sizes, k, [F.desc("customers"), by]).select(
        F.lit(by).alias("grouped_by"),
        "place",
        F.col(by).cast("string").alias("segment"),
        "customers",
    )


def _resolve_pair_label(columns: set[str]) -> Column:
    """Use ``pair_label`` if present; otherwise build a label from the item columns, falling back to the rank."""
    if "pair_label" in columns:
        return F.col("pair_label")
    columns_by_side = [
        [
            F.col(name).cast("string")
            for name in (f"{item}_desc", item, f"{item}_code")
            if name in columns
        ]
        for item in ("item_a", "item_b")
    ]
    if not all(columns_by_side):
        return F.col("place").cast("string")
    return F.concat_ws(
        "  +  ",
        *[F.coalesce(*side_columns, F.lit("")) for side_columns in columns_by_side],
    )


def top_product_pairs(
    affinity: DataFrame,
    k: int = 15,
    width: int = 40,
    compact_k: int = 10,
    compact_width: int = 36,
) -> DataFrame:
    """Return the ``k`` most frequent pairs with a two-line ``pair_text``.

    ``compact_text`` is populated only for the top ``compact_k`` pairs.
    """
    keys = [name for name in _PAIR_KEYS if name in affinity.columns]
    label = _resolve_pair_label(set(affinity.columns))
    return top_rows(affinity, k, [F.desc("purchase_count"), *keys]).select(
        "place",
        *keys,
        "purchase_count",
        stacked_pair_label(label, width).alias("pair_text"),
        F.when(
            F.col("place") <= compact_k, stacked_pair_label(label, compact_width)
        ).alias("compact_text"),
    )


def top_return_rates(
    rates: DataFrame, k: int = 15, min_sold: int = MIN_SOLD
) -> DataFrame:
    """Select the ``k`` highest return rates and add a percentage label.

    When charted by description, codes with the same description share one bar, whose length is
    their mean return rate, ``description_rate``.
    """
    top_rates = top_rows(
        rates.filter(F.col("total_sold") > min_sold),
        k,
        [F.desc("return_rate"), *PRODUCT],
    )
    return top_rates.select(
        "place",
        *rates.columns,
        percent_label(F.col("return_rate")).alias("rate_label"),
        F.avg("return_rate")
        .over(Window.partitionBy("description"))
        .alias("description_rate"),
    )


def weekday_profile(days: DataFrame) -> DataFrame:
    """Return labelled order totals for all seven weekdays, Monday first, from ``peak_purchase_days``."""
    weekday_totals = [
        F.struct(
            F.lit(position).alias("place"),
            F.lit(day_name).alias("day_name"),
            total(
                F.when(F.col("day_of_week") == day_of_week, F.col("total_orders"))
            ).alias("total_orders"),
        )
        for position, (day_name, day_of_week) in enumerate(WEEKDAYS.items(), start=1)
    ]
    return days.agg(F.array(weekday_totals).alias("week")).select(F.inline("week"))
