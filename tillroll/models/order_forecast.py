"""Hourly order forecasts, computed as the recent weekly level times a weekly seasonal profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null, safe_divide, total
from tillroll.functions.times import at_hour, truncate_to_day
from tillroll.models.history import with_age
from tillroll.operators.activity import hour_slot
from tillroll.operators.prepare import dated_lines

# Weekly seasonality changes slowly and the level quickly, so they use different decay rates.
SEASONALITY_HALF_LIFE_WEEKS = 13
LEVEL_HALF_LIFE_WEEKS = 1
# At this order count, the last week has the same weight as the smoothed level; more orders increase its weight.
CREDIBLE_ORDERS = 200


def _weekly_level(history: DataFrame) -> float:
    """Estimate weekly order volume. ``history`` needs a ``week`` column counting back from 0, the latest week."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    last_week_orders, weighted_orders, oldest_week = history.agg(
        total(F.when(F.col("week") == 0, F.col("orders"))),
        total(F.col("orders") * F.pow(decay, "week")),
        zero_if_null(F.max("week")),
    ).first()
    smoothed = weighted_orders * (1 - decay) / (1 - decay ** (oldest_week + 1))
    last_week_weight = last_week_orders / (last_week_orders + CREDIBLE_ORDERS)
    return last_week_weight * last_week_orders + (1 - last_week_weight) * smoothed


def _forecast(sales: DataFrame, weeks: int, days_ahead: int) -> DataFrame:
    by_hour = dated_lines(sales).groupBy(
        truncate_to_day("invoice_ts").alias("day"), hour_slot()
    )
    counts = with_age(
        by_hour.agg(F.count_distinct("invoice_no").alias("orders")), "day", days_ahead
    )
    weekday = (F.col("age") % 7).alias("weekday")
    history = counts.withColumn("week", F.floor(F.col("age") / 7) - weeks).filter(
        F.col("week") >= 0
    )

    weighted_orders = total(
        F.col("orders") * F.pow(0.5, F.col("week") / SEASONALITY_HALF_LIFE_WEEKS)
    )
    seasonal_profile = history.groupBy(weekday, "hour").agg(
        total(F.when(F.col("week") == 0, F.col("orders"))).alias("naive_orders"),
        weighted_orders.alias("faded"),
    )
    predicted = safe_divide(
        "faded", history.agg(weighted_orders).scalar()
    ) * _weekly_level(history)

    calendar = (
        counts.agg(F.date_add(F.max("day"), days_ahead).alias("last_day"))
        .dropna()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1))))
        .select("*", weekday, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    return (
        calendar.join(counts, ["age", "hour"], "left")
        .join(seasonal_profile, ["weekday", "hour"], "left")
        .select(
            at_hour(F.date_sub("last_day", "age"), F.col("hour")).alias("hour_start"),
            zero_if_null("orders").alias("actual_orders"),
            zero_if_null("naive_orders").alias("naive_orders"),
            zero_if_null(predicted).alias("predicted_orders"),
        )
    )


def hourly_order_forecast(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Backtest the hourly order forecast on the last ``weeks`` weeks, using only earlier sales.

    The result includes actual orders and a seasonal naive baseline that repeats the last training week.
    """
    return _forecast(sales, weeks, days_ahead=0)


def order_outlook(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast hourly orders for ``weeks`` weeks after the end of the history."""
    return _forecast(sales, weeks, days_ahead=7 * weeks).select(
        "hour_start", "predicted_orders"
    )
