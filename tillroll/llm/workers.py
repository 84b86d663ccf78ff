"""Helpers for running the library's Python code on executors, over size-bounded slices of Arrow data."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillroll.sources.filesystem import join_path, get_filesystem_and_path
from tillroll.sources.scratch import get_application_dir

# Intermediate arrays can use up to 20 times a slice's size in memory.
SLICE_BYTES = 4 * 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors so that tasks can import it without installing it."""
    package_dir = Path(__file__).parent.parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package isn't a directory, it came from a --py-files archive, which Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        fs, zip_path = get_filesystem_and_path(
            spark, join_path(get_application_dir(spark), f"library-{uuid4().hex}.zip")
        )
        stream = fs.create(zip_path, False)
        stream.write(buffer.getvalue())
        stream.close()
        sc.addPyFile(fs.makeQualified(zip_path).toUri().toString())
        _shipped_app_ids.add(sc.applicationId)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` of string or binary data. Values are never split."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def _iter_slices_releasing_memory(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Like :func:`iter_slices`, but release unused Arrow memory after each slice instead of at worker exit."""
    for row_slice in iter_slices(values, max_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that passes its arguments to ``func`` as Arrow arrays, sliced by the byte size of the first.

    ``func`` must return one value per row, as an array or a list.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices_releasing_memory(columns[0])
        )
        return pa.concat_arrays([pa.array(chunk, arrow_type) for chunk in chunks])

    return F.arrow_udf(apply, spark_type)


def map_slices(
    df: DataFrame,
    sizing_col: str,
    func: Callable,
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices sized by the bytes in ``sizing_col``. ``func`` must return a dict of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices_releasing_memory(
                batch[sizing_col], max_bytes
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(apply, schema)
