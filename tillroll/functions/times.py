"""Date and time expressions. All timestamps are ``timestamp_ntz``, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"

# Captures the month, day, year and time of an invoice timestamp. Any other text matches with empty groups.
_INVOICE_TIME_PATTERN = r"(?s)\A(?:(\d\d?)/(\d\d?)/((?!0000)\d{4})( \d\d?:\d\d)\z|.*)"


def wall_clock_time(text: Column, fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """Parse text with a Spark datetime pattern; null unless it is a valid timestamp in exactly that format.

    A timestamp in a daylight saving gap of the session time zone is valid and is not shifted.
    """
    if fmt == INVOICE_TIME_FORMAT:
        # Each failed cast throws a costly exception inside Spark, so null out malformed text first.
        iso = F.nullif(
            F.regexp_replace(text, _INVOICE_TIME_PATTERN, "$3-$1-$2$4"), F.lit("--")
        )
        return iso.try_cast("timestamp_ntz")
    as_utc = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(as_utc), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def format_invoice_time(timestamp: Column) -> Column:
    """Format a timestamp as an invoice date string with minute precision."""
    return F.regexp_replace(
        timestamp.cast("string"), r"\A(\d{4})-(\d\d)-(\d\d)( \d\d:\d\d).*", "$2/$3/$1$4"
    )


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_quarter(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the quarter."""
    return F.trunc(truncate_to_day(timestamp_col), "quarter")


def at_hour(day: Column, hour: Column) -> Column:
    """Build the timestamp at the start of ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return at_hour(truncate_to_day(timestamp_col), F.hour(timestamp_col))


def month_index(date_col: str) -> Column:
    """Return a sequential month index for a date column, so that differences count calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
