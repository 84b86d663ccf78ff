"""Ingestion of CSV exports into the typed Parquet invoice table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.exports import validate_exports
from tillroll.schema import INVOICE_LINE
from tillroll.sources.csv_exports import read_csv, read_exports
from tillroll.sources.filesystem import check_not_overwritten
from tillroll.sources.results import write_table
from tillroll.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table ``dst`` with the CSV records from ``src`` and return the written table.

    No records are dropped; use :func:`load_with_quarantine` to filter out invalid ones. For files that
    do not match the invoice export layout, pass a ``schema`` or set ``infer_schema``.
    """
    check_not_overwritten(spark, src, dst)
    df = (
        read_csv(spark, src, schema)
        if infer_schema or schema
        else read_exports(spark, src)
    )
    log.info(
        "Converting %s to %s with the schema\n%s", src, dst, df.schema.treeString()
    )
    return write_table(df, dst)


def load_with_quarantine(
    raw_df: DataFrame, dst: str, quarantine_path: str
) -> DataFrame:
    """Write valid records to the invoice table ``dst`` and rejected records to ``quarantine_path``.

    ``raw_df`` has ``file_name``, ``line_no`` and ``raw_text``, which rejected records retain along with a
    ``reason``. Lines are parsed once, and both outputs are overwritten. Returns the rejected records.
    """
    check_not_overwritten(raw_df.sparkSession, dst, quarantine_path)
    is_rejected = F.col("reason").isNotNull()
    lineage_cols = ["file_name", "line_no", "raw_text"]
    lineage_if_rejected = {
        name: F.when(is_rejected, F.col(name)) for name in lineage_cols
    }
    with scratch_scope(raw_df.sparkSession):
        validated_df = materialize(
            validate_exports(raw_df).withColumns(lineage_if_rejected)
        )
        write_table(validated_df.filter(~is_rejected).select(INVOICE_LINE.names), dst)
        return write_table(
            validated_df.filter(is_rejected).select(*lineage_cols, "reason"),
            quarantine_path,
        )
