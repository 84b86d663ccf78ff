"""Input tables for named queries, each stored as a file or directory at ``<tables>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prepare import sales_lines, add_time_and_total
from tillroll.plans.analysis import publish
from tillroll.sources.filesystem import join_path
from tillroll.sources.invoices import read_feed, read_transactions
from tillroll.sources.scratch import scratch_path


def table_path(tables: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return join_path(tables, f"{name}.parquet")


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a Parquet table without transformations."""
    return spark.read.parquet(table_path(tables, name))


def load_history(spark: SparkSession, tables: str) -> DataFrame:
    """Read the eight transaction columns of ``invoice_lines``."""
    return read_transactions(spark, table_path(tables, "invoice_lines"))


def load_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``invoice_lines`` and add the invoice timestamp and line total."""
    return add_time_and_total(load_history(spark, tables))


def load_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``invoice_lines`` and filter to sales lines."""
    return sales_lines(load_lines(spark, tables))


def load_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Read the records in ``invoice_feed``."""
    return read_feed(spark, table_path(tables, "invoice_feed"))


def publish_result(
    df: DataFrame, name: str, output: str | None, single_file: bool
) -> DataFrame:
    """Write one of the seven main results under ``output``, falling back to a scratch directory."""
    return publish(
        df, output or scratch_path(df.sparkSession, "results"), name, single_file
    )
