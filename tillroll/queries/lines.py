"""Queries for each stage of invoice line preparation."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import as_double
from tillroll.operators import prepare
from tillroll.operators.prepare import DEFAULT_RULES, ProductRules
from tillroll.queries.inputs import load_history, load_lines
from tillroll.queries.shared_sql import (
    BASE_CTES,
    HAS_FEE_CODE,
    HAS_FEE_PREFIX,
    HAS_NOTE_KEYWORD,
    LINE_COLUMNS,
)


def read_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Read the invoice table, check for its eight required columns, and cast them to the schema types."""
    return load_history(spark, tables)


READ_TRANSACTIONS_SQL = f"SELECT {LINE_COLUMNS} FROM invoice_lines"


def parse_invoice_time(spark: SparkSession, tables: str) -> DataFrame:
    """Add a parsed timestamp to each invoice line, or null if the date cannot be parsed."""
    return prepare.parse_invoice_time(load_history(spark, tables))


PARSE_INVOICE_TIME_SQL = f"{BASE_CTES} SELECT {LINE_COLUMNS}, invoice_ts FROM typed"


def add_line_total(spark: SparkSession, tables: str) -> DataFrame:
    """Add the line total to each invoice line as an exact decimal."""
    return prepare.add_line_total(load_history(spark, tables))


ADD_LINE_TOTAL_SQL = f"{BASE_CTES} SELECT {LINE_COLUMNS}, line_total::DECIMAL(29, 3) AS line_total FROM typed"


def typed_invoice_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each invoice line with its parsed timestamp and line total."""
    return load_lines(spark, tables).withColumn("line_total", as_double("line_total"))


TYPED_INVOICE_LINES_SQL = (
    f"{BASE_CTES} SELECT * REPLACE (line_total::DOUBLE AS line_total) FROM typed"
)


def sales_base(spark: SparkSession, tables: str) -> DataFrame:
    """Return paid purchases by known customers, the input to all customer and basket analyses."""
    return prepare.sales_lines(typed_invoice_lines(spark, tables)).drop("invoice_date")


SALES_BASE_SQL = f"{BASE_CTES} SELECT * EXCLUDE (invoice_date) REPLACE (line_total::DOUBLE AS line_total) FROM sales"


def product_base(
    spark: SparkSession, tables: str, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Select product sales and returns, excluding fees, vouchers and staff notes."""
    return prepare.product_lines(typed_invoice_lines(spark, tables), rules).drop(
        "invoice_date"
    )


PRODUCT_BASE_SQL = f"{BASE_CTES} SELECT * EXCLUDE (invoice_date) REPLACE (line_total::DOUBLE AS line_total) FROM products"


def exclude_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out lines whose stock code exactly matches a fee code."""
    return prepare.exclude_codes(load_history(spark, tables), DEFAULT_RULES.codes)


EXCLUDE_CODES_SQL = f"{READ_TRANSACTIONS_SQL} WHERE NOT {HAS_FEE_CODE}"


def exclude_code_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out lines whose stock code starts with a fee or voucher prefix."""
    return prepare.exclude_code_prefixes(
        load_history(spark, tables), DEFAULT_RULES.prefixes
    )


EXCLUDE_CODE_PREFIXES_SQL = (
    f"{READ_TRANSACTIONS_SQL} WHERE stock_code IS NULL OR NOT {HAS_FEE_PREFIX}"
)


def exclude_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out lines whose description contains a staff note keyword."""
    return prepare.exclude_descriptions(
        load_history(spark, tables), DEFAULT_RULES.keywords
    )


EXCLUDE_DESCRIPTIONS_SQL = f"{READ_TRANSACTIONS_SQL} WHERE NOT {HAS_NOTE_KEYWORD}"
