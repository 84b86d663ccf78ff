"""Streaming ingestion of CSV exports into the invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.exports import parse_exports
from tillroll.schema import INVOICE_LINE
from tillroll.streaming.runner import BATCH_BYTES, with_trigger


def start_csv_ingest(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append the records of every new file in ``src`` to the Parquet invoice table ``dst``, exactly once.

    Records are cast to the invoice schema using the same rules as the batch conversion. The file
    sink logs its commits, so Spark readers ignore uncommitted files left by an interrupted run.
    """
    lines = (
        spark.readStream.schema("raw_text string")
        .option("maxBytesPerTrigger", batch_bytes)
        .text(str(src))
    )
    writer = (
        parse_exports(lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", str(checkpoint))
    )
    return with_trigger(writer, interval).start(str(dst))


def ingest_csv(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    interval: str | None = None,
) -> DataFrame:
    """Run :func:`start_csv_ingest` until the query terminates, then return the invoice table."""
    start_csv_ingest(spark, src, dst, checkpoint, interval).awaitTermination()
    return spark.read.schema(INVOICE_LINE).parquet(str(dst))
