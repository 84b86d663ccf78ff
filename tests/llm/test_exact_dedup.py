"""Tests for streaming deduplication across multiple batches, restarts and hash collisions."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.building import collect_sorted
from tests.comparing import physical_plan
from tests.test_refresh import stopping_at_the_commit
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import (
    drop_duplicates,
    find_duplicates,
    streaming_duplicates,
)
from tillroll.sources.scratch import materialize

BATCHES = [
    [(5, "alpha"), (1, "beta"), (2, None), (3, "alpha "), (4, "Alpha")],
    [(9, "alpha"), (0, "beta"), (7, ""), (8, "gamma"), (8, "gamma")],
    [(6, "alpha"), (None, "beta"), (None, "delta"), (10, "é"), (11, "é")],
]
DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def write_batch(input_dir, batch_index: int) -> None:
    input_dir.mkdir(exist_ok=True)
    ids, texts = zip(*BATCHES[batch_index])
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}),
        input_dir / f"{9 - batch_index} [é%].parquet",
    )


def expected_decisions(num_batches: int, keep=max) -> list[tuple]:
    rows = [
        (doc_id, text or "")
        for batch in BATCHES[:num_batches]
        for doc_id, text in batch
    ]
    decisions = []
    for index, (doc_id, text) in enumerate(rows):
        group_ids = [other_id for other_id, other_text in rows if other_text == text]
        keep_id = keep(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        decisions.append(
            (doc_id, keep_id, len(group_ids), rows.index((keep_id, text)) == index)
        )
    return sorted(
        decisions, key=lambda row: [(value is not None, value) for value in row]
    )


def test_state_survives_restarts_and_failure_before_commit(spark, split_up, tmp_path):
    input_dir = tmp_path / "in box"
    store_dir = tmp_path / "store"
    for batch_index in range(3):
        write_batch(input_dir, batch_index)
        if batch_index == 1:
            with stopping_at_the_commit():
                find_duplicates(spark, input_dir, store_dir)
        assert collect_sorted(
            find_duplicates(spark, input_dir, store_dir), *DECISION_COLUMNS
        ) == expected_decisions(batch_index + 1)
    checkpoint_conf = json.loads(
        (store_dir / "_stream" / "offsets" / "0").read_text().splitlines()[1]
    )["conf"]
    assert "RocksDB" in checkpoint_conf["spark.sql.streaming.stateStore.providerClass"]


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    for batch_index in range(3):
        write_batch(tmp_path / "inbox", batch_index)
    weak_hash_stream = streaming_duplicates(
        keep=F.min, digest=lambda text: (F.length(text) % 2).cast("string")
    )
    decisions = weak_hash_stream.follow(
        spark, tmp_path / "inbox", tmp_path / "store", batch_bytes=1
    )
    assert collect_sorted(decisions, *DECISION_COLUMNS) == expected_decisions(3, min)
    assert len(list((tmp_path / "store" / "_commits").glob("0*"))) == 3


def test_texts_are_never_broadcast(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    write_batch(tmp_path / "inbox", 1)
    find_duplicates(spark, tmp_path / "inbox")
    [comparison_plan] = [plan for plan in plans if "first_text" in plan]
    assert "Broadcast" not in comparison_plan


def test_drop_duplicates_preserves_other_rows_and_columns(odd_docs):
    deduplicated = drop_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted(deduplicated) == [
        row
        for row in dict.fromkeys(collect_sorted(odd_docs))
        if row[0] not in (0, 11, -(2**63))
    ]
