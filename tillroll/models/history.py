"""Row age relative to the end of the history, for time-based train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize


def with_age(df: DataFrame, date_col: str, days_ahead: int = 0) -> DataFrame:
    """Materialize ``df`` and add ``age``, the number of calendar days from ``date_col`` to the latest date.

    ``days_ahead`` shifts the reference date forward, which turns a backtest into a forecast.
    """
    materialized = materialize(df)
    latest_day = materialized.agg(F.max(F.unix_date(date_col))).first()[0] or 0
    return materialized.withColumn(
        "age", latest_day + days_ahead - F.unix_date(date_col)
    )
