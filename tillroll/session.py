"""SparkSession helpers and recommended configuration for these jobs.

The library gives the same results in any session; these settings only affect performance.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One sketch per day or weekday slot fits in memory, so raise the default sort-based fallback of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no custom JARs, and per-session class loaders force Spark to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings without overriding values the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource configuration are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
