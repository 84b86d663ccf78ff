"""Test data builders and helpers. All shops, customers and invoices are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.prepare import add_time_and_total
from tillroll.schema import INVOICE_LINE

SHOP_CSV = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,10A,RED MUG,60,1/3/2011 8:26,2.50,1,UK
1001,20,BLUE PLATE,50,1/3/2011 8:26,1.00,1,UK
1001,20,BLUE PLATE,50,1/3/2011 8:26,1.00,1,UK
1001,POST,POSTAGE,1,1/3/2011 8:26,18.00,1,UK
1002,10A,RED MUG,60,1/3/2011 15:00,2.50,1,UK
1003,10A,RED MUG,4,1/10/2011 9:59,2.50,1,France
1003,9,TEA + CAKE SET,101,1/10/2011 10:00,4.00,1,France
1004,10A,RED MUG,5,1/4/2011 23:59,2.50,2,UK
1004,9,TEA + CAKE SET,1,1/4/2011 23:59,4.00,2,UK
1005,30,,200,1/5/2011 0:01,0.50,2,UK
1005,40,HAND PAINTED VINTAGE CERAMIC GARDEN LANTERN LARGE,1,1/5/2011 0:01,12.00,2,UK
1006,50,GREATEST DAD CARD,150,1/9/2011 12:00,0.40,3,UK
1007,m,SAMPLE PACK,120,1/9/2011 12:30,0.50,4,UK
1008,M,SAMPLE PACK,120,1/6/2011 12:00,0.10,5,Spain
1009,gift_0001_30,VOUCHER,101,1/7/2011 12:00,1.00,6,UK
1010,giftbox,PAPER BOX,101,1/7/2011 13:00,1.00,,UK
1011,10A,RED MUG,10,1/11/2011 9:00,0.00,7,UK
C1012,10A,RED MUG,-14,1/12/2011 9:00,2.50,1,UK
C1013,20,BLUE PLATE,-5,1/12/2011 9:00,1.00,1,UK
C1014,9,TEA + CAKE SET,-206,1/12/2011 9:00,4.00,,UK
1015,10A,wrongly coded,-500,1/12/2011 9:00,0.00,,UK
1016,,NO CODE,0,1/12/2011 9:00,1.00,8,UK
1017,60,CANDLE,1,not a date,3.00,9,UK
"""


def format_invoice_time(timestamp: datetime) -> str:
    """Format a timestamp in the invoice date format, ``M/d/yyyy H:mm``."""
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year:04d} {timestamp.hour}:{timestamp.minute:02d}"


def make_line(**overrides) -> dict:
    """Build an invoice line for a default sale, overriding the given columns."""
    defaults = ("1", "A", "MUG", 1, "1/2/2024 9:00", Decimal(1), 1, "UK")
    return {**dict(zip(INVOICE_LINE.names, defaults)), **overrides}


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = INVOICE_LINE
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = INVOICE_LINE,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_typed_lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return add_time_and_total(make_df(spark, rows))


def make_basket_sales(
    spark: SparkSession, baskets: Iterable[Iterable[str]]
) -> DataFrame:
    """Build one invoice per basket of stock codes, each with a distinct customer."""
    return make_typed_lines(
        spark,
        [
            make_line(invoice_no=str(basket_id), customer_id=basket_id, stock_code=code)
            for basket_id, codes in enumerate(baskets)
            for code in codes
        ],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first, optionally selecting only ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
