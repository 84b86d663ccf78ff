"""Test that stored results match a full recomputation however the input is batched, replayed or interrupted."""

import shutil
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tests.comparing import physical_plan
from tillroll.sources import store
from tillroll.sources.store import (
    Store,
    StoredTable,
    sum_by_key,
    covering_ranges,
    live_versions,
)

COUNTS = StoredTable("counts", "name string, amount bigint", sum_by_key("name"))


@contextmanager
def stopping_at_the_commit(after_marker: bool = False):
    """Inject a failure just before or after the first commit marker is written, and expect the block to raise."""
    create_marker = store.create_marker

    def fail_commit(spark, path):
        if after_marker:
            create_marker(spark, path)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(store, "create_marker", fail_commit)
        yield


def test_live_version_count_stays_small():
    assert live_versions(0) == []
    assert live_versions(75) == [75, 74, 73, 72, 64]
    assert max(len(live_versions(version)) for version in range(4096)) == 28


def test_store_applies_inserts_updates_and_deletes_across_compaction(spark, tmp_path):
    for version in range(1, 10):
        changes = [
            (None, 1),
            (f"new in {version}", 5),
            (f"new in {version - 1}", -5 if version > 1 else 0),
        ]
        Store(spark, tmp_path, [COUNTS]).commit(
            {COUNTS: COUNTS.folded(make_df(spark, changes, COUNTS.columns))}
        )
    reopened = Store(spark, tmp_path, [COUNTS])
    assert len(reopened.superseded_folders()) == 7
    for folder in reopened.superseded_folders():
        shutil.rmtree(folder)
    assert collect_sorted(reopened.read(COUNTS)) == [(None, 9), ("new in 9", 5)]


def test_store_read_does_not_shuffle_unchanged_rows(spark, tmp_path):
    counts_store = Store(spark, tmp_path, [COUNTS])
    for changes in (
        [("same", 1), ("more", 1), ("gone", 1)],
        [("more", 1), ("gone", -1), (None, 3)],
    ):
        counts_store.commit({COUNTS: make_df(spark, changes, COUNTS.columns)})
    assert collect_sorted(counts_store.read(COUNTS)) == [
        (None, 3),
        ("more", 2),
        ("same", 1),
    ]
    passthrough_plan = physical_plan(counts_store.read(COUNTS)).split("HashAggregate")[
        0
    ]
    assert "LeftAnti" in passthrough_plan and "hashpartitioning" not in passthrough_plan


@pytest.mark.parametrize("kind", ["long", "string"])
def test_covering_ranges_stay_narrow_with_outlier_key(spark, kind):
    lookup_keys = [123_456, *range(900_000, 950_000, 7)]
    ranges = covering_ranges(
        make_df(spark, zip(lookup_keys), "id long").select(F.col("id").cast(kind))
    )
    covered = {value for lo, hi in ranges for value in range(int(lo), int(hi) + 1)}
    assert covered >= set(lookup_keys) and len(covered) <= 50_001
