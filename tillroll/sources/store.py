"""Versioned Parquet tables with atomic multi-table upserts.

A commit writes only the changed keys of each table to ``<table>/<version>``, then writes a marker
to ``_commits``. Readers see only committed versions and combine rows with the same key using the
table's merge rule, so an interrupted commit leaves the last complete version readable. Every eighth
commit also compacts the previous seven, every 64th the previous 63, and so on. This limits the
number of directories to scan without rewriting a table on every change. A store supports only one
writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import total
from tillroll.operators.ordering import top_per_group
from tillroll.sources.filesystem import join_path, count_glob_matches, create_marker
from tillroll.sources.scratch import materialize

FOLDERS_PER_MERGE = 8
# Maximum number of range predicates per lookup. Fewer ranges are wider, but never miss a row.
LOOKUP_RANGES = 64


@dataclass(frozen=True)
class StoredTable:
    """A table definition: its name, DDL schema, and the rule for merging rows with the same key.

    Each file is sorted by the ``sorted_by`` column, which also serves as the lookup key.
    """

    name: str
    columns: str
    merge: Callable[[DataFrame], DataFrame]
    sorted_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def shaped(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema."""
        return df.to(self.schema)

    def folded(self, df: DataFrame) -> DataFrame:
        """Apply the table schema and merge rule, returning one row per key."""
        return self.merge(self.shaped(df))

    @property
    def key(self) -> tuple[str, ...]:
        """Columns whose values must match for rows to be merged."""
        if isinstance(self.merge, _SumMergeRule):
            return self.merge.key
        return (self.sorted_by,) if self.sorted_by else ()


@dataclass(frozen=True, eq=False)
class _SumMergeRule:
    key: tuple[str, ...]
    other_rules: Mapping[str, Callable[[str], Column]]

    def __call__(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.key]
        merged = df.groupBy(*self.key).agg(
            *[
                self.other_rules.get(name, total)(name).alias(name)
                for name in value_cols
            ]
        )
        return merged.filter(
            reduce(
                or_,
                [
                    F.col(name) != 0
                    for name in value_cols
                    if name not in self.other_rules
                ],
            )
        )


def sum_by_key(
    *key: str, **agg_overrides: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge rule that sums values by key and drops rows whose sums are all 0.

    ``agg_overrides`` replaces the sum with another aggregate for a column, such as ``last_seen=F.max``.
    """
    return _SumMergeRule(key, agg_overrides)


def covering_ranges(df: DataFrame) -> list[tuple[str, str]]:
    """Return narrow ranges that cover all non-null values of a single-column DataFrame.

    Values are grouped by string prefix, trimming only enough trailing characters to stay within
    ``LOOKUP_RANGES``. Bounds are returned as strings so that any type round-trips through Python unchanged.
    """
    value = F.col(df.columns[0])
    value_str = value.cast("string")
    trim_length = F.explode(F.lit([1, 2, 3, 4, 6, 9, 12, 2**30])).alias("dropped")
    prefix = F.left(value_str, F.length(value_str) - F.col("dropped")).alias("stem")
    groups = df.dropna().select(value, trim_length).groupBy("dropped", prefix)
    ranges = groups.agg(
        F.min(value).cast("string").alias("lo"), F.max(value).cast("string").alias("hi")
    )
    range_rows = sorted(
        top_per_group(ranges, LOOKUP_RANGES + 1, ["stem"], ["dropped"]).collect()
    )
    candidates = (
        [(row.lo, row.hi) for row in rows]
        for _, rows in groupby(range_rows, lambda row: row.dropped)
    )
    return next(
        (candidate for candidate in candidates if len(candidate) <= LOOKUP_RANGES), []
    )


def live_versions(version: int) -> list[int]:
    """Return the versions whose directories together contain all commits up to ``version``, newest first."""
    versions = []
    while version:
        versions.append(version)
        compaction_span = 1
        while version % (compaction_span * FOLDERS_PER_MERGE) == 0:
            compaction_span *= FOLDERS_PER_MERGE
        version -= compaction_span
    return versions


class Store:
    """A snapshot of the tables under one path, taken when opened and advanced by this instance's commits."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[StoredTable]):
        self.spark = spark
        self.path = str(path)
        self.tables = tuple(tables)
        self.version = count_glob_matches(spark, join_path(path, "_commits", "[0-9]*"))
        if self.version:
            self._require_same_tables()

    def _require_same_tables(self) -> None:
        """Check that the declared and stored tables match; a commit that omits a table makes it unreadable."""
        names = [table.name for table in self.tables]
        version_dir = f"{self.version:09d}"
        patterns = [
            join_path(self.path, dir_glob, version_dir)
            for dir_glob in ("[^_]*", "{" + ",".join(names) + "}")
        ]
        if any(
            count_glob_matches(self.spark, pattern) != len(names)
            for pattern in patterns
        ):
            raise ValueError(
                f"The store at {self.path} belongs to another result: its tables are not {names}."
            )

    def _folder(self, table: StoredTable, version: int) -> str:
        return join_path(self.path, table.name, f"{version:09d}")

    def _scan(self, table: StoredTable, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return table.shaped(self.spark.range(0).limit(0))
        return self.spark.read.schema(table.columns).parquet(
            *[self._folder(table, v) for v in versions]
        )

    def unmerged(self, table: StoredTable) -> DataFrame:
        """Return all stored rows of a table, leaving the caller to merge them by key."""
        return self._scan(table, live_versions(self.version))

    def read(self, table: StoredTable) -> DataFrame:
        """Return the current rows of a table. Unchanged rows in the oldest live version bypass the merge."""
        versions = live_versions(self.version)
        if len(versions) <= 1:
            return self._scan(table, versions)
        if not table.key:
            return table.merge(self._scan(table, versions))
        changes = self._scan(table, versions[:-1])
        key_hash = F.xxhash64(*table.key)
        changed_hashes = materialize(
            changes.select(key_hash.alias("_touched")).distinct()
        )
        unchanged, changed = (
            self._scan(table, versions[-1:]).join(
                changed_hashes, key_hash == F.col("_touched"), join_type
            )
            for join_type in ("left_anti", "left_semi")
        )
        return unchanged.unionByName(table.merge(changed.union(changes)))

    def lookup(self, table: StoredTable, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows whose ``sorted_by`` value appears in ``keys_df``.

        IDs and timestamps increase as data arrives, so range predicates on the lookup keys let the
        scan skip most of the history using Parquet statistics, including gaps between old and new keys.
        """
        df = self.unmerged(table)
        key_col = table.sorted_by
        if not self.version:
            return df
        keys = materialize(keys_df.select(key_col).distinct())
        dtype = table.schema[key_col].dataType
        filters = [
            F.col(key_col).between(*[F.lit(b).cast(dtype) for b in bounds])
            for bounds in covering_ranges(keys)
        ]
        return (
            df.filter(reduce(or_, filters, F.lit(False)))
            .join(keys, key_col, "left_semi")
            .select(df.columns)
        )

    def has_commit(self, label: str, version: int | None = None) -> bool:
        """Return whether a commit with this label exists, optionally at a specific version."""
        version_glob = "[0-9]*[0-9]" if version is None else f"{version:09d}"
        return bool(
            count_glob_matches(
                self.spark, join_path(self.path, "_commits", version_glob + label)
            )
        )

    def commit(self, changes: Mapping[StoredTable, DataFrame], label: str = "") -> None:
        """Commit upserts and deletes as one new version. ``changes`` contains one row per changed key."""
        version = self.version + 1
        versions_to_compact = [
            v for v in live_versions(self.version) if v not in live_versions(version)
        ]

        def write_table(table: StoredTable) -> None:
            df = (
                table.shaped(changes[table])
                if table in changes
                else self._scan(table, [])
            )
            if versions_to_compact:
                df = table.shaped(
                    table.merge(self._scan(table, versions_to_compact).union(df))
                )
            if table.sorted_by:
                df = df.sortWithinPartitions(table.sorted_by)
            df.write.mode("overwrite").parquet(self._folder(table, version))

        run_concurrently(
            self.spark,
            {table.name: partial(write_table, table) for table in self.tables},
        )
        create_marker(
            self.spark, join_path(self.path, "_commits", f"{version:09d}{label}")
        )
        self.version = version

    def superseded_folders(self) -> list[str]:
        """List directories needed only by readers of older versions. The store never deletes them itself."""
        active_versions = live_versions(self.version)
        superseded_versions = [
            v for v in range(1, self.version) if v not in active_versions
        ]
        return [
            self._folder(table, v) for table in self.tables for v in superseded_versions
        ]
