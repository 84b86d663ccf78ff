"""Parsing, validating and profiling raw CSV export lines, given in a ``raw_text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_fields
from tillroll.functions.times import wall_clock_time
from tillroll.schema import EXPORT_COLUMNS, INVOICE_LINE

# Ordered from narrowest to widest. A column is inferred as the widest type required by any of its values.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _split_records(raw_df: DataFrame) -> DataFrame:
    """Filter to record lines and split them into a ``fields`` array and the eight invoice columns as strings."""
    line = F.col("raw_text")
    records = raw_df.filter(csv_fields.is_record(line)).withColumn(
        "fields", csv_fields.split_fields(line)
    )
    return records.withColumns(
        {
            name: csv_fields.unquote_field(F.get("fields", index))
            for index, name in enumerate(INVOICE_LINE.names)
        }
    )


def _typed_columns() -> list[Column]:
    return [csv_fields.cast_field(name).alias(name) for name in INVOICE_LINE.names]


def parse_exports(raw_df: DataFrame) -> DataFrame:
    """Parse every record, including malformed ones, into a typed invoice line. Supports streaming input.

    Missing fields and malformed numbers become null and extra fields are ignored.
    """
    return _split_records(raw_df).select(_typed_columns())


def validate_exports(raw_df: DataFrame) -> DataFrame:
    """Return each record with its typed columns and a ``reason``: the first validation error, or null if valid."""

    def fails_cast(name: str) -> Column:
        return F.col(name).isNotNull() & csv_fields.cast_field(name).isNull()

    date = F.col("invoice_date")
    reason = (
        F.when(~csv_fields.has_sound_quotes(F.col("raw_text")), "bad_quotes")
        .when(F.size("fields") != len(EXPORT_COLUMNS), "field_count")
        .when(fails_cast("quantity"), "bad_quantity")
        .when(fails_cast("unit_price"), "bad_price")
        .when(fails_cast("customer_id"), "bad_customer")
        .when(date.isNotNull() & wall_clock_time(date).isNull(), "bad_date")
    )
    return _split_records(raw_df).select(
        *raw_df.columns, *_typed_columns(), reason.alias("reason")
    )


def _narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a value, or null for null input."""
    integer_value = F.when(text.rlike(csv_fields.INTEGER_PATTERN), text).try_cast(
        "bigint"
    )
    return F.coalesce(
        (~integer_value.between(-(2**31), 2**31 - 1)).cast("int"),
        F.when(text.rlike(csv_fields.DECIMAL_PATTERN), 2).when(text.isNotNull(), 3),
    )


def infer_export_types(raw_df: DataFrame) -> DataFrame:
    """Infer column types per ``file_name`` to detect schema drift between exports."""
    column_stats = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(header).alias("column_name"),
            F.max(_narrowest_type(F.col(name))).alias("type_index"),
            F.count(name).alias("filled"),
        )
        for column_no, (header, name) in enumerate(
            zip(EXPORT_COLUMNS, INVOICE_LINE.names), start=1
        )
    ]
    inferred_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.col("type_index")), F.lit("string")
    )
    return (
        _split_records(raw_df)
        .groupBy("file_name")
        .agg(F.array(column_stats).alias("columns"))
        .select("file_name", F.inline("columns"))
        .select(
            "file_name",
            "column_no",
            "column_name",
            inferred_type.alias("inferred_type"),
            "filled",
        )
    )
