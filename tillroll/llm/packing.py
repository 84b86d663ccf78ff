"""Bin-pack document chunks into as few training sequences as possible, without splitting them.

Only the length histogram is collected to the driver, with at most one row per token of capacity. The
resulting plan has as many slots of each length as there are chunks, so sorting both by length and
matching row numbers assigns every chunk a slot. Skewed lengths or keys are spread across many tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.configurations import Configuration, plan_sequences
from tillroll.llm.runs import run_offsets
from tillroll.operators.ordering import with_position
from tillroll.sources.scratch import materialize


def _slot_runs(plan: Sequence[tuple[Configuration, int]]) -> Iterator[tuple[int, ...]]:
    """Yield (length, first sequence id, offset, copies per sequence, slot count) per configuration and length."""
    first_sequence_id = 0
    for configuration, num_sequences in plan:
        offset = 0
        for length, copies in configuration:
            yield length, first_sequence_id, offset, copies, copies * num_sequences
            offset += length * copies
        first_sequence_id += num_sequences


def pack(
    chunks_df: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    ``length`` must not exceed the capacity. Rows of equal length are assigned in a pseudorandom order
    determined by ``key_cols``, and duplicate rows each get their own slot. Rows with a null or
    non-positive length get nulls. Existing columns are preserved, except that the two outputs are overwritten.
    """
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset"))
    has_tokens = F.coalesce(F.col("length") > 0, F.lit(False))
    length_counts_df = (
        materialized_df.filter(has_tokens)
        .groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
    )
    histogram = dict(sorted(length_counts_df.collect()))
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity} tokens."
        )
    runs = np.array(
        sorted(_slot_runs(plan_sequences(histogram, capacity))), np.int64
    ).reshape(-1, 5)
    run_starts = run_offsets(runs[:, -1])

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slot(position: pa.Array) -> pa.Array:
        slot_idx = position.to_numpy() - 1
        run_idx = np.searchsorted(run_starts, slot_idx, "right") - 1
        length, first_sequence_id, offset, copies, _ = runs[run_idx].T
        sequence_idx, copy_idx = np.divmod(slot_idx - run_starts[run_idx], copies)
        return pa.StructArray.from_arrays(
            [first_sequence_id + sequence_idx, offset + copy_idx * length],
            ["sequence_id", "offset"],
        )

    file_metadata = materialized_df.metadataColumn("_metadata")
    sort_hashes = F.xxhash64(*key_cols).alias("lot"), F.xxhash64(
        file_metadata["file_name"], file_metadata["row_index"]
    ).alias("repeat")
    keyed_df = materialized_df.filter(has_tokens).select(
        "length", *sort_hashes, F.struct("*").alias("row")
    )
    assigned_df = with_position(keyed_df, ["length", "lot", "repeat"]).select(
        "row", assign_slot("position").alias("slot")
    )
    return assigned_df.select("row.*", "slot.*").unionByName(
        materialized_df.filter(~has_tokens), allowMissingColumns=True
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and its chunks' ``offsets`` and ``doc_ids``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )
