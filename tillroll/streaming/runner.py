"""Shared sources, triggers and exactly-once sink for the streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import default_settings, is_single_machine
from tillroll.sources.filesystem import join_path, count_glob_matches, is_file
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.store import Store, StoredTable

# Process a backlog in micro-batches of about this size to limit reprocessing after an interruption.
BATCH_BYTES = 64 * 2**30

# Lines can arrive arbitrarily late, so state never expires and must be stored on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # RocksDB would otherwise preallocate megabytes of disk per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    path = str(path)
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger for ``interval``, such as ``"1 minute"``, or ``availableNow`` if unset."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each key without nulls once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every row and send all duplicates of a hot key to one task; an
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the logged
    batch start time, so it is stable across retries and its min and max match only for new keys.
    """
    df = stream.select(*keys, F.current_timestamp().alias("batch")).dropna(subset=keys)
    return (
        df.groupBy(*keys)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .select(*keys)
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if is_single_machine(spark):
        # Each shuffle partition gets its own state store, and Spark defaults to 200 partitions.
        return {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return _STATE_SETTINGS


@dataclass(frozen=True)
class LiveResult:
    """A stored result that is incrementally updated from a stream with the given ``schema``.

    ``updates`` is the streaming transformation, including any stateful operators. ``changes``
    converts a micro-batch of its output into changes to ``tables``, and ``rows`` reads the result
    from those tables. ``ignores_repeats`` marks the result as idempotent: rows the store has
    already processed have no effect.
    """

    schema: StructType
    tables: tuple[StoredTable, ...]
    updates: Callable[[DataFrame], DataFrame]
    changes: Callable[[Store, DataFrame], Mapping[StoredTable, DataFrame]]
    rows: Callable[[Store], DataFrame]
    ignores_repeats: bool = False

    def start(
        self, stream: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the store at ``path``, checkpointing under the same path.

        Unless the result is idempotent, batch n must be committed as store version n + 1 so that
        batches replayed by Spark can be detected.
        """
        spark = stream.sparkSession
        store = Store(spark, path, self.tables)
        checkpoint = join_path(path, "_stream")
        if (
            store.version
            and not self.ignores_repeats
            and not count_glob_matches(spark, checkpoint)
        ):
            raise ValueError(
                f"Without its checkpoint, there is no telling which rows the store at {path} holds."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if self.ignores_repeats or batch_id == store.version:
                with scratch_scope(spark):
                    store.commit(self.changes(store, batch))
            elif batch_id == store.version - 1:
                # This batch is already committed, but Spark must execute it to checkpoint its state.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"Batch {batch_id} doesn't follow version {store.version} of the store at {path}."
                )

        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
        )
        with default_settings(spark, _state_settings(spark)):
            return (
                with_trigger(writer, interval)
                .option("checkpointLocation", checkpoint)
                .start()
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.rows(Store(spark, path, self.tables))

    def follow(
        self,
        spark: SparkSession,
        src: str,
        path: str,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Stream the Parquet files at ``src`` into the store until the query terminates, then return the result."""
        self.start(
            read_parquet_stream(spark, src, self.schema, batch_bytes), path, interval
        ).awaitTermination()
        return self.read(spark, path)
