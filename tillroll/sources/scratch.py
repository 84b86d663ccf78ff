"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of an iterative job. Spark
also knows its actual size, so a join broadcasts it only when it is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise; only graph iterations use a join
hint. Each application creates its own subdirectory, which is deleted on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_single_machine
from tillroll.sources.filesystem import join_path, get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return Path(_get_local_temp_dir().name).as_uri()


def get_application_dir(spark: SparkSession) -> str:
    """Get or create this application's subdirectory of the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        application_dir = join_path(checkpoint_dir, f"tillroll-{uuid4().hex}")
        fs, hadoop_path = get_filesystem_and_path(spark, application_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[cache_key] = application_dir
    return _application_dirs[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, valid until the application or active scope ends."""
    return join_path(
        _scope.get() or get_application_dir(spark), f"{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created inside the block on exit. Long-running jobs need this cleanup."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = get_filesystem_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the checkpoint directory and read it back, so it is computed only once."""
    return _materialize_at(df, scratch_path(df.sparkSession, "table"))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Run ``step``, :func:`materialize` its result, and delete its intermediate tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _materialize_at(step(), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_paths.pop(df, None):
            fs, hadoop_path = get_filesystem_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)
