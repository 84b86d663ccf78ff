"""Customer repurchase and spend forecasts, backtested on a holdout period at the end of the history.

Models are trained on several earlier windows, with features as of the start of each window and
labels from within it. They then predict the holdout period from features as of its start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide, total
from tillroll.functions.times import truncate_to_day
from tillroll.models.fitting import fit_log_linear_regression, fit_logistic_regression
from tillroll.models.history import with_age
from tillroll.operators.prepare import dated_lines
from tillroll.sources.scratch import materialize

HORIZON_DAYS = 90
YEAR_DAYS = 365
# Four windows of the default horizon cover every season.
TRAINING_WINDOWS = 4


def _daily_spend(sales: DataFrame, days_ahead: int = 0) -> DataFrame:
    by_customer_day = dated_lines(sales).groupBy(
        "customer_id", truncate_to_day("invoice_ts").alias("day")
    )
    return with_age(
        by_customer_day.agg(F.sum("line_total").alias("spent")), "day", days_ahead
    )


def _customer_snapshots(
    daily_spend: DataFrame, cutoffs: Sequence[int], horizon: int
) -> DataFrame:
    """Compute customer features as of each cutoff (in days before the end) and spend over the next ``horizon`` days."""
    days_before = F.col("age") - F.col("cutoff")
    is_past = days_before >= 0
    is_recent = days_before.between(0, horizon - 1)

    def sum_spend(condition: Column) -> Column:
        return total(F.when(condition, F.col("spent"))).cast("double")

    return (
        daily_spend.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(days_before >= -horizon)
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(is_past, days_before)).alias("recency"),
            F.count_if(is_past).alias("visits"),
            F.count_if(is_recent).alias("recent_visits"),
            sum_spend(is_past).alias("past_value"),
            sum_spend(is_recent).alias("previous_value"),
            sum_spend(~is_past).alias("actual_value"),
        )
        .filter(F.col("visits") > 0)
    )


def _build_training_set(daily_spend: DataFrame, horizon: int) -> DataFrame:
    history = daily_spend.filter(F.col("age") >= horizon)
    history_days = (history.agg(F.max("age")).first()[0] or 0) + 1 - horizon
    # Split a short history in half so that there is data for both features and labels.
    window_days = max(min(horizon, history_days // 2), 1)
    return _customer_snapshots(
        history,
        [horizon + window_days * (i + 1) for i in range(TRAINING_WINDOWS)],
        window_days,
    )


def _features() -> list[Column]:
    return [
        F.sqrt("recency"),
        F.log1p("visits"),
        F.log1p("recent_visits"),
        F.log1p(safe_divide("past_value", "visits")),
    ]


def _seasonal_factor(daily_spend: DataFrame, horizon: int) -> float:
    """Return mean daily revenue one year before the forecast period, relative to the last year of training data.

    Defaults to 1 if less than a full year of training data is available.
    """

    def avg_daily_revenue(min_age: int, num_days: int) -> Column:
        in_window = F.col("age").between(min_age, min_age + num_days - 1)
        return F.sum(F.when(in_window, F.col("spent"))).cast("double") / num_days

    has_full_year = F.max("age") >= YEAR_DAYS + horizon - 1
    factor = F.when(
        has_full_year,
        safe_divide(
            avg_daily_revenue(YEAR_DAYS, horizon), avg_daily_revenue(horizon, YEAR_DAYS)
        ),
    )
    return daily_spend.filter(F.col("age") >= horizon).agg(factor).first()[0] or 1.0


def repurchase_prediction(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each existing customer's repurchase ``probability`` and actual outcome for the last ``horizon`` days."""
    daily_spend = _daily_spend(sales)
    repurchased = F.col("actual_value") > 0
    probability = fit_logistic_regression(
        _build_training_set(daily_spend, horizon), _features(), repurchased
    )
    return _customer_snapshots(daily_spend, [horizon], horizon).select(
        "customer_id",
        "recency",
        repurchased.alias("bought_again"),
        probability.alias("probability"),
    )


def _forecast_value(daily_spend: DataFrame, horizon: int) -> DataFrame:
    """Forecast spend with a hurdle model, P(purchase) * E[spend | purchase], since most customers spend nothing."""
    train_df = materialize(_build_training_set(daily_spend, horizon))
    features = _features()
    spend = F.col("actual_value")
    probability = fit_logistic_regression(train_df, features, spend > 0)
    amount = fit_log_linear_regression(
        train_df.filter(spend > 0), features, spend
    ) * _seasonal_factor(daily_spend, horizon)
    return _customer_snapshots(daily_spend, [horizon], horizon).withColumns(
        {"probability": probability, "predicted_value": probability * amount}
    )


def future_value_prediction(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Predict each existing customer's spend in the last ``horizon`` days, with actual and prior-period spend."""
    forecast = _forecast_value(_daily_spend(sales), horizon)
    return forecast.select(
        "customer_id", "previous_value", "actual_value", "predicted_value"
    )


def customer_outlook(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each customer's purchase probability and expected spend for the ``horizon`` days after the history."""
    forecast = _forecast_value(_daily_spend(sales, days_ahead=horizon), horizon)
    return forecast.select("customer_id", "recency", "probability", "predicted_value")
