"""Column expressions for monetary amounts and quantities.

Amounts are summed as decimals, so totals and the ranks derived from them don't depend on row
order. They are cast to double only in the final output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_double(name: str) -> Column:
    """Cast a column to double, keeping its name."""
    return F.col(name).cast("double").alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(_to_column(value), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def units_sold() -> Column:
    """Return a line's quantity if it is positive, otherwise 0."""
    return F.greatest(F.col("quantity").cast("long"), F.lit(0))


def units_returned() -> Column:
    """Return the absolute value of a line's quantity if it is negative, otherwise 0."""
    return F.greatest(-F.col("quantity").cast("long"), F.lit(0))


def mean_gap_days(
    first_ts: Column | str, last_ts: Column | str, distinct_count: Column | str
) -> Column:
    """Return the mean calendar days between consecutive distinct timestamps, or null for fewer than two.

    Consecutive gaps add up to the span from first to last, so no sorting is needed.
    """
    return safe_divide(F.datediff(last_ts, first_ts), _to_column(distinct_count) - 1)
