"""Schemas of the input tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 3)

INVOICE_LINE = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", MONEY),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

# One feed record for an invoice line. The latest record per line_id is the current version.
FEED_DELIVERY = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *INVOICE_LINE.fields,
    ]
)

# CSV export headers, in INVOICE_LINE field order.
EXPORT_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Composite product key: the same stock code with a different description is a separate product.
PRODUCT = ("stock_code", "description")


def to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL string, such as ``"a int, b string"``. Unlike ``toDDL``, this needs no session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
