"""WARC source and sink. Each task streams whole files and buffers only a few records at a time.

Tasks access files through PyArrow, which supports shared disks, HDFS, S3 and similar storage.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.warc_records import (
    CorruptRecordError,
    compress_record,
    iter_gzip_members,
    parse_record,
)
from tillroll.llm.workers import SLICE_BYTES, iter_slices, ship_library
from tillroll.operators.layout import repartition_for_fanout, get_partition_count
from tillroll.sources.filesystem import (
    join_path,
    count_glob_matches,
    create_marker,
    get_filesystem_and_path,
)
from tillroll.sources.scratch import materialize

SUFFIX = ".warc.gz"
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_FILES_SCHEMA = pa.schema(
    {"name": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    """Serialize a page as a gzipped WARC record, using its ``digest`` and, for revisits, the ``original`` page ID."""

    def make_record_id(page_id: int | None) -> str:
        name = f"{date}/{page_id}/{page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] is not None
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_PATTERN.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return compress_record(
        headers,
        f"{http_head}\r\n\r\n".encode() + (b"" if is_revisit else page["payload"]),
        compression_level,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = payloads.join(materialize(duplicates.drop("pages")), "digest", "left")
    return joined.withColumn("original", F.nullif("original", "page_id"))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression_level: int = 4,
) -> DataFrame:
    """Write pages to a directory with no existing archives. Return each file's name, record count and size.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is stored in full and
    the others become revisit records. Rows that share that ID are also stored in full, under the
    same record ID; a page with a null ID is never a revisit target. A missing ``url`` becomes
    ``about:blank``, and other columns are ignored.

    Tasks write to hidden staging files, and only those from attempts that Spark accepted are renamed,
    so failed or retried tasks neither drop nor duplicate records. ``_SUCCESS`` marks completion.
    """
    spark = pages.sparkSession
    ship_library(spark)
    if count_glob_matches(spark, join_path(output_dir, f"{{*{SUFFIX},_SUCCESS}}")):
        raise FileExistsError(f"{output_dir} holds archives already.")
    hadoop_fs, hadoop_path = get_filesystem_and_path(spark, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        )
        members = (
            _serialize_page(page, date, compression_level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_member in members:
            file_stats = {"name": uuid4().hex + SUFFIX, "records": 0, "bytes": 0}
            with fs.open_output_stream(
                join_path(path, f"_{file_stats['name']}.open"), None, SLICE_BYTES
            ) as stream:
                for member in chain([first_member], members):
                    file_stats["records"] += 1
                    file_stats["bytes"] += stream.write(member)
                    if file_stats["bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([file_stats], _FILES_SCHEMA)

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if fs.get_file_info(join_path(path, name)).type == FileType.NotFound:
                    fs.move(join_path(path, f"_{name}.open"), join_path(path, name))
            yield batch

    staged = materialize(
        _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_FILES_SCHEMA)
        )
    )
    committed = materialize(
        repartition_for_fanout(staged, "name").mapInArrow(commit_files, staged.schema)
    )
    create_marker(spark, join_path(output_dir, "_SUCCESS"))
    return committed


def _read_file_records(uri: str, strict: bool) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_file(path) as stream:
        for offset, member in iter_gzip_members(stream):
            try:
                headers, http_head, payload = parse_record(member)
            except CorruptRecordError as error:
                if strict:
                    raise CorruptRecordError(
                        f"{error} at byte {offset} of {uri}"
                    ) from None
                rows.append({"file": uri, "offset": offset, "damage": str(error)})
            else:
                header_values = [
                    headers.get(f"warc-{name}")
                    for name in ("type", "record-id", "refers-to", "target-uri")
                ]
                rows.append(
                    dict(
                        zip(
                            _RECORDS_SCHEMA.names,
                            (uri, offset, *header_values, headers, http_head, payload),
                        )
                    )
                )
            buffered_bytes += len(member or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.gz`` files at a path, directory or glob into one row per WARC record, verifying digests.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all
    WARC ``headers`` keyed by lowercase name, ``http_head``, the raw ``payload``, and ``damage``.
    In ``strict`` mode, a corrupt record fails the job. Otherwise it becomes a row with the error
    message in ``damage``, and reading resumes at the next valid gzip member.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_file_records(uri, strict)

    files = spark.read.format("binaryFile").load(
        str(path), pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    file_paths = files.select("_metadata.file_path").repartitionByRange(
        get_partition_count(spark), "file_path"
    )
    return file_paths.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from a revisit's target record, or otherwise from the record itself.

    The struct is null if a revisit's target is missing. The input is materialized, so drop unneeded
    columns beforehand.
    """
    materialized = materialize(records.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit)
    non_revisits = materialized.where(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    targets = non_revisits.select(F.col("record_id").alias("refers_to"), "original")
    referenced = targets.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        revisits.join(materialize(referenced), "refers_to", "left")
    )
