"""Readers for the Parquet invoice table and the invoice line feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.functions.csv_fields import cast_field
from tillroll.functions.times import format_invoice_time
from tillroll.schema import EXPORT_COLUMNS, FEED_DELIVERY, INVOICE_LINE, to_ddl


def conform_to_schema(
    df: DataFrame,
    schema: StructType = INVOICE_LINE,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename and cast columns to ``schema``, dropping extras. Raise ``ValueError`` if any are missing.

    Export headers such as ``InvoiceNo`` are recognised; ``column_mapping`` maps other source names to
    schema names. As with CSV exports, invoice line values that cannot be cast become null.
    """
    source_to_target = {
        **dict(zip(EXPORT_COLUMNS, INVOICE_LINE.names)),
        **(column_mapping or {}),
    }
    target_to_source = {source_to_target.get(name, name): name for name in df.columns}
    if missing_columns := [
        name for name in schema.names if name not in target_to_source
    ]:
        raise ValueError(
            f"The table lacks the columns {missing_columns}; it has {df.columns}."
        )
    if to_ddl(df.schema) == to_ddl(schema):
        return df

    def conform_column(field: StructField) -> Column:
        column = F.col(f"`{target_to_source[field.name]}`")
        source_type = dict(df.dtypes)[target_to_source[field.name]]
        if source_type == "string":
            column = cast_field(field.name, column)
        elif field.name == "invoice_date" and source_type.startswith("timestamp"):
            column = format_invoice_time(column)
        cast = column.try_cast if field.name in INVOICE_LINE.names else column.cast
        return cast(field.dataType).alias(field.name)

    return df.select([conform_column(field) for field in schema])


def read_transactions(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the eight invoice line columns from a Parquet table; see :func:`conform_to_schema`."""
    return conform_to_schema(
        spark.read.parquet(str(path)), INVOICE_LINE, column_mapping
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of feed records: invoice lines with ``line_id`` and ``received_at``."""
    return conform_to_schema(spark.read.parquet(str(path)), FEED_DELIVERY)
