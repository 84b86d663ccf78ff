"""Predict the probability that a purchase is returned, using information available at the time of sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null
from tillroll.functions.times import truncate_to_day
from tillroll.models.fitting import fit_logistic_regression
from tillroll.models.history import with_age
from tillroll.operators.prepare import dated_lines, is_return, is_sale
from tillroll.sources.scratch import materialize

FOLDS = 5
# Pseudo-count for smoothing product and customer return rates towards the overall rate.
PRIOR_PURCHASES = 20


def purchase_outcomes(lines: DataFrame, return_days: int = 30) -> DataFrame:
    """Label each purchase (customer, stock code, ``sale_day``) with whether it was ``returned`` within ``return_days``.

    Each window partition holds one row per calendar day for a customer and stock code.
    """
    transactions = dated_lines(
        lines.filter(is_sale() | is_return()).dropna(subset=["customer_id"])
    )
    daily_activity = transactions.groupBy(
        "customer_id", "stock_code", truncate_to_day("invoice_ts").alias("sale_day")
    ).agg(
        F.sum(F.when(~is_return(), F.col("quantity"))).alias("units"),
        F.max(F.when(~is_return(), F.col("unit_price"))).cast("double").alias("price"),
        F.bool_or(is_return()).alias("has_return"),
    )
    lookahead_window = Window.partitionBy("customer_id", "stock_code").orderBy(
        F.desc("sale_day")
    )
    next_return = F.min(F.when(F.col("has_return"), F.col("sale_day"))).over(
        lookahead_window
    )
    returned = F.coalesce(
        F.datediff(next_return, "sale_day") <= return_days, F.lit(False)
    )
    return (
        daily_activity.withColumn("returned", returned)
        .filter(F.col("units").isNotNull())
        .drop("has_return")
    )


def _out_of_fold_return_counts(purchases: DataFrame, key: str) -> DataFrame:
    """Build an array of purchase and return counts per ``key``: one entry excluding each fold, then the totals."""
    fold_counts = [
        F.struct(
            F.count_if(F.col("fold") != fold).alias("purchases"),
            F.count_if((F.col("fold") != fold) & F.col("returned")).alias("returns"),
        )
        for fold in range(FOLDS + 1)
    ]
    return materialize(
        purchases.groupBy(key).agg(F.array(fold_counts).alias(f"{key}_record"))
    )


def _log_return_share(key: str, overall_rate: float) -> Column:
    counts = F.get(f"{key}_record", F.col("fold"))
    smoothed_returns = zero_if_null(counts["returns"]) + PRIOR_PURCHASES * overall_rate
    return F.log(
        smoothed_returns / (zero_if_null(counts["purchases"]) + PRIOR_PURCHASES)
    )


def predict_return_risk(
    lines: DataFrame, return_days: int = 30, held_out_days: int = 90
) -> DataFrame:
    """Predict the return ``probability`` for held-out purchases whose outcome is already known.

    The model is trained on purchases whose return period ended before the holdout period. Its main
    features are the product and customer return rates. For training rows, these are computed
    out-of-fold to prevent target leakage.
    """
    # Drop null stock codes after computing age: they aren't purchases, but can still set the latest sale date.
    purchases = with_age(purchase_outcomes(lines, return_days), "sale_day").dropna(
        subset=["stock_code"]
    )
    history = purchases.filter(F.col("age") >= held_out_days + return_days).withColumn(
        "fold", F.pmod(F.unix_date("sale_day"), F.lit(FOLDS))
    )
    test_df = purchases.filter(
        F.col("age").between(return_days, held_out_days - 1)
    ).withColumn("fold", F.lit(FOLDS))
    overall_rate = history.agg(
        (F.count_if("returned") + 1) / (F.count("*") + 2)
    ).first()[0]

    train_df = history
    features = [F.log1p("units"), F.log1p("price")]
    for key in ("stock_code", "customer_id"):
        return_counts = _out_of_fold_return_counts(history, key)
        train_df = train_df.join(return_counts, key, "left")
        test_df = test_df.join(return_counts, key, "left")
        features.append(_log_return_share(key, overall_rate))
    probability = fit_logistic_regression(train_df, features, F.col("returned"))
    return test_df.select(
        "customer_id",
        "stock_code",
        "sale_day",
        "returned",
        probability.alias("probability"),
    )
