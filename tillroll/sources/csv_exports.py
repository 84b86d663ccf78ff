"""Readers for CSV exports of invoice lines. All of them split large files across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.exports import parse_exports
from tillroll.operators.ordering import number_runs


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header row, inferring types unless ``schema`` is given.

    Schema inference requires a second pass and can mistake codes such as ``00123`` for numbers, so it
    is best for exploring an unfamiliar export. Use :func:`read_exports` for the standard export schema.
    """
    return spark.read.csv(
        str(path), schema=schema, header=True, inferSchema=schema is None, escape='"'
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read typed invoice lines from CSV files with the eight export columns and a header row."""
    return parse_exports(
        spark.read.text(str(path)).select(F.col("value").alias("raw_text"))
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with their source location as ``file_name``, ``line_no`` (1-based) and ``raw_text``."""
    lines_df = spark.read.text(str(path)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw_text"),
    )
    numbered_df = number_runs(lines_df, run=F.col("block_start"), by=["file_name"])
    return numbered_df.select(
        "file_name", F.col("position").alias("line_no"), "raw_text"
    )
