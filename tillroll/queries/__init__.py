"""Named queries that run each analysis with default parameters on a directory of Parquet tables.

Each query is a function of ``(spark, tables)``. Queries expressible in plain SQL have a DuckDB
reference query defined next to them as ``<NAME>_SQL``; the tests compare the two results.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    activity,
    charts,
    customers,
    estimates,
    growth,
    jobs,
    lines,
    quality,
    returns,
    streams,
)

_ANALYSES = (
    lines,
    quality,
    customers,
    growth,
    returns,
    activity,
    charts,
    estimates,
)
TOPICS = (*_ANALYSES, jobs, streams)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
