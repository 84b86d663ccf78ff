"""Exact deduplication of a stream of Parquet files, with state that never expires.

The state is a streaming aggregation in RocksDB. For each digest it stores the ``doc_id`` and the
locator (file and row index) of the first occurrence, but not the text. Whenever a document matches
a stored digest, both texts are fetched by locator and compared byte for byte, so a hash collision
can't merge different texts. Duplicates are partially aggregated before the shuffle, so a very
frequent text doesn't cause skew. Input files must not be moved or deleted after ingestion.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.store import Store, StoredTable
from tillroll.streaming.runner import BATCH_BYTES, LiveResult

_GLOB_SIGN = re.compile(r"[][{}*?\\]")

DOCUMENT = StructType().add("doc_id", LongType()).add("text", StringType())

# Append-only, one row per document. ``rival_text`` holds the text only if it differs from the first with that digest.
SIGHTINGS = StoredTable(
    "sightings",
    "doc_id long, locator struct<file: string, row: long>, digest string, rival_text string, "
    "first_id long, first_locator struct<file: string, row: long>",
    merge=lambda df: df,
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as a lowercase hex string."""
    return F.sha2(text, 256)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _row_locator(scan: DataFrame) -> Column:
    """Return each Parquet row's locator. Normalizes hostless URIs, which differ between streaming and batch reads."""
    metadata = scan.metadataColumn("_metadata")
    file_path = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return F.struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )


def fetch_by_locator(locators: DataFrame, schema: StructType) -> DataFrame:
    """Fetch the row at each distinct ``locator`` as a ``content`` struct with the given schema.

    Only the referenced files are read. The requested rows are marked in bitmaps, which are usually
    small enough for Spark to broadcast, avoiding a shuffle of the other rows in those files.
    """
    spark = locators.sparkSession
    bitmap_keys = [
        F.col("locator.file").alias("file"),
        F.shiftright("locator.row", 6).alias("word"),
    ]
    row_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("locator.row") % 64).cast("int")
    )
    bitmaps = materialize(
        locators.groupBy(*bitmap_keys)
        .agg(F.bit_or(row_mask).alias("wanted"))
        .hint("rebalance")
    )
    paths = [unquote(row.file) for row in bitmaps.select("file").distinct().collect()]
    scan = spark.read.schema(schema).parquet(
        *[_GLOB_SIGN.sub(r"\\\g<0>", path) for path in paths]
    )
    rows = scan.select(_row_locator(scan), F.struct("*").alias("content")).select(
        "*", *bitmap_keys
    )
    matched_rows = rows.join(bitmaps, ["file", "word"]).filter(
        F.col("wanted").bitwiseAND(row_mask) != 0
    )
    return matched_rows.select("locator", "content")


def _verify_batch(_: Store, batch: DataFrame) -> dict[StoredTable, DataFrame]:
    """Join each new document to the first occurrence of its digest and compare texts to detect hash collisions."""
    updates = materialize(batch)
    is_new_doc = F.col("locator").isNotNull()
    first_seen = updates.filter(~is_new_doc).select(
        "digest", "first_id", "first_locator"
    )
    occurrences = materialize(
        updates.filter(is_new_doc)
        .select("doc_id", "locator", "digest")
        .join(first_seen, "digest")
    )
    candidate_pairs = occurrences.select("locator", "first_locator").filter(
        F.col("locator") != F.col("first_locator")
    )
    locators = candidate_pairs.select(
        F.explode(F.array("locator", "first_locator")).alias("locator")
    )
    texts = materialize(
        fetch_by_locator(locators, DOCUMENT)
        .select("locator", "content.text")
        .withColumn("text", _text_or_empty())
    )
    # Force a sort-merge join: duplicates compress so well that Spark would underestimate their size and broadcast them.
    new_texts = texts.hint("merge")
    first_texts = texts.toDF("first_locator", "first_text").hint("merge")
    text_pairs = candidate_pairs.join(new_texts, "locator").join(
        first_texts, "first_locator"
    )
    collisions = text_pairs.filter(F.col("text") != F.col("first_text")).select(
        "locator", F.col("text").alias("rival_text")
    )
    return {SIGHTINGS: occurrences.join(materialize(collisions), "locator", "left")}


def _select_survivors(store: Store, keep: Callable[[Column], Column]) -> DataFrame:
    """Flag the row to keep in each group of exact duplicates."""
    occurrences = store.read(SIGHTINGS).withColumn(
        "group", F.struct("first_locator", "rival_text")
    )
    has_id = F.col("doc_id").isNotNull()
    candidate = F.struct("doc_id", "locator")
    survivor = F.coalesce(keep(F.when(has_id, candidate)), keep(candidate))
    groups = materialize(
        occurrences.groupBy("group").agg(
            survivor.alias("keeper"), F.count("*").alias("group_size")
        )
    )
    return occurrences.join(groups, "group").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        "digest",
        "locator",
    )


def streaming_duplicates(
    keep: Callable = F.max, digest: Callable[[Column], Column] = sha256
) -> LiveResult:
    """Define the streaming deduplication. ``keep`` (``max`` or ``min``) picks the ``doc_id`` to keep in each group.

    The result has one row per document seen so far: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and ``locator``. Texts are compared byte for byte, with null treated as empty. Exactly
    one row per group is kept: ties on ID are broken by locator, and a null ID is kept only if its
    group has no non-null ID. Extra columns are not read.
    """

    def build_updates(stream: DataFrame) -> DataFrame:
        new_docs = stream.select(
            "doc_id", _row_locator(stream), digest(_text_or_empty()).alias("digest")
        )
        # In a stream this is the checkpointed batch start time, so the earliest occurrence wins, even on a retry.
        occurrence = F.struct(F.current_timestamp().alias("batch"), "locator", "doc_id")
        state = (
            new_docs.select("digest", occurrence.alias("first"))
            .groupBy("digest")
            .agg(F.min("first").alias("first"))
        )
        first_seen = state.select("digest", "first.doc_id", "first.locator").toDF(
            "digest", "first_id", "first_locator"
        )
        return first_seen.unionByName(new_docs, allowMissingColumns=True)

    return LiveResult(
        DOCUMENT,
        (SIGHTINGS,),
        build_updates,
        _verify_batch,
        lambda store: _select_survivors(store, keep),
    )


def find_duplicates(
    spark: SparkSession,
    src: str,
    store: str | None = None,
    keep: Callable = F.max,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process the files at ``src`` not yet recorded in ``store``; return the result of :func:`streaming_duplicates`."""
    return streaming_duplicates(keep).follow(
        spark, src, store or scratch_path(spark, "dedup"), batch_bytes=batch_bytes
    )


def drop_duplicates(docs: DataFrame, keep: Callable = F.max) -> DataFrame:
    """Deduplicate by text, preserving all columns. The input is staged as Parquet so that each row has a locator."""
    spark = docs.sparkSession
    staging_path = scratch_path(spark, "documents")
    docs.write.parquet(staging_path, compression="zstd")
    survivors = find_duplicates(spark, staging_path, keep=keep).filter("kept")
    return fetch_by_locator(survivors.select("locator"), docs.schema).select(
        "content.*"
    )
