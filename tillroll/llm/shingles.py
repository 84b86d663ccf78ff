"""Build per-document shingle sets, filtered to shared shingles and sorted by ascending document frequency.

Frequencies are computed across the corpus without exploding to one row per shingle. Documents are
partitioned into chunks, and each chunk emits one packed list of distinct shingles and counts per
hash bucket. Each bucket sums the counts and returns a one-byte frequency level per shingle. Chunks
and buckets are bounded in size, and their number scales with the corpus.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.measures import zero_if_null, total
from tillroll.llm.runs import run_offsets, unpack_flat, pack_runs
from tillroll.llm.words import split_words
from tillroll.llm.workers import SLICE_BYTES, ship_library
from tillroll.operators.layout import get_partition_count
from tillroll.sources.scratch import materialize

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_LEVELS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "asked_by": pa.int32(), "levels": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "levels": pa.binary(),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must lie above 0 and at most at 1."
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding errors don't drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, intersection, union):
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def largest_partner(self, size, num_missing):
        """Return the maximum size of a matching set that lacks ``num_missing`` of this set's shingles."""
        numerator, denominator = self._ratio
        return (size - num_missing) * denominator // numerator - num_missing


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text in ascending order.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    sets = []
    for doc_idx, (start, num_words) in enumerate(
        zip(words.bounds.tolist(), np.diff(words.bounds).tolist())
    ):
        sorted_hashes = np.sort(
            hashes[start + doc_idx * (width - 1) :][
                : max(num_words - width + 1, min(num_words, 1))
            ]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


@dataclass(frozen=True)
class _ShingleCounter:
    """Three-stage document frequency count over ``parts`` chunks and the same number of hash buckets."""

    similarity: Similarity
    parts: int

    def _sets_and_slots(self, docs: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Return shingle sets and their slots (bucket ID plus 32 hash bits). Collisions only inflate frequencies."""
        sets = shingle_sets(docs["text"].combine_chunks(), self.similarity.words)
        hashes = np.concatenate(sets)
        return sets, ((hashes >> 32) % self.parts << 32) | (hashes & 0xFFFFFFFF)

    def count_chunk(self, docs: pa.Table) -> pa.Table:
        slots, counts = np.unique(self._sets_and_slots(docs)[1], return_counts=True)
        buckets, starts = np.unique(slots >> 32, return_index=True)
        packed = [
            pack_runs(values.astype(np.uint32), np.append(starts, len(slots)))
            for values in (slots, counts)
        ]
        return pa.table(
            [buckets, np.full(len(buckets), docs["chunk"][0].as_py()), *packed],
            _COUNTS_SCHEMA,
        )

    def total_bucket(self, partial_counts: pa.Table) -> pa.Table:
        keys, offsets = unpack_flat(partial_counts["keys"], np.uint32)
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(
            key_indices, unpack_flat(partial_counts["counts"], np.uint32)[0]
        )
        levels = np.ceil(np.log2(totals)).astype(np.uint8)[key_indices]
        return pa.table(
            [
                partial_counts["bucket"],
                partial_counts["chunk"],
                pack_runs(levels, offsets),
            ],
            _LEVELS_SCHEMA,
        )

    def reduce_chunk(self, docs: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        sets, slots = self._sets_and_slots(docs)
        sizes = [len(hashes) for hashes in sets]
        slot_levels = unpack_flat(bucket_levels.sort_by("bucket")["levels"], np.uint8)[
            0
        ]
        levels_by_doc = np.split(
            slot_levels[np.unique(slots, return_inverse=True)[1]],
            run_offsets(sizes)[1:-1],
        )
        rows = []
        for hashes, levels in zip(sets, levels_by_doc):
            num_shared = np.count_nonzero(levels)
            if num_shared and num_shared >= self.similarity.least_overlap(len(hashes)):
                order = np.argsort(levels, kind="stable")[-num_shared:]
                rows.append(
                    (
                        xxhash.xxh3_128_digest(hashes),
                        hashes[order].tobytes(),
                        levels[order].tobytes(),
                    )
                )
            else:
                rows.append((None, None, None))
        return pa.table([docs["doc_id"], sizes, *zip(*rows)], _SETS_SCHEMA)


def assign_chunks(
    docs: DataFrame, chunk_bytes: int = SLICE_BYTES
) -> tuple[DataFrame, int]:
    """Return ``doc_id`` and ``text`` with a ``chunk`` ID that is stable across reads, and the number of chunks.

    Rows are hash partitioned. To avoid skew, duplicates that together exceed ``chunk_bytes`` are
    partitioned by a generated ID instead. That ID is nondeterministic, so it must be materialized.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("lot")
    )
    key_stats = keyed_docs.groupBy("lot").agg(
        F.sum(zero_if_null(F.octet_length("text")) + 64).alias("bytes"),
        F.count("*").alias("n"),
    )
    skewed_key = F.when(
        (F.col("n") > 1) & (F.col("bytes") > chunk_bytes), F.col("lot")
    ).alias("lot")
    sizes = materialize(
        key_stats.groupBy(skewed_key).agg(F.sum("bytes").alias("bytes"))
    )
    total_bytes, num_skewed_keys = sizes.agg(total("bytes"), F.count("lot")).first()
    if num_skewed_keys:
        salted_docs = keyed_docs.join(sizes, "lot", "left_semi").withColumn(
            "lot", F.xxhash64(F.monotonically_increasing_id())
        )
        keyed_docs = keyed_docs.join(sizes, "lot", "left_anti").unionByName(
            materialize(salted_docs)
        )
    num_chunks = max(
        -(-total_bytes // chunk_bytes), get_partition_count(docs.sparkSession)
    )
    return (
        keyed_docs.select(
            "doc_id",
            "text",
            F.pmod("lot", F.lit(num_chunks)).cast("int").alias("chunk"),
        ),
        num_chunks,
    )


def shared_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document with its ``doc_id``, shingle set ``size`` and shared shingles.

    ``shingles`` packs the hashes that also occur in other documents, sorted by frequency level and
    then by value. ``levels`` packs those levels, defined as ``ceil(log2(document frequency))``.
    Identical sets have the same ``digest``. All three are null if too few shingles are shared to match.
    """
    ship_library(docs.sparkSession)
    chunked_docs, num_chunks = assign_chunks(docs)
    counter = _ShingleCounter(similarity, num_chunks)
    counts = chunked_docs.groupBy("chunk").applyInArrow(
        lambda rows: counter.count_chunk(rows), from_arrow_schema(_COUNTS_SCHEMA)
    )
    levels = counts.groupBy("bucket").applyInArrow(
        lambda rows: counter.total_bucket(rows), from_arrow_schema(_LEVELS_SCHEMA)
    )
    cogrouped = chunked_docs.groupBy("chunk").cogroup(levels.groupBy("asked_by"))
    return cogrouped.applyInArrow(
        lambda rows, bucket_levels: counter.reduce_chunk(rows, bucket_levels),
        from_arrow_schema(_SETS_SCHEMA),
    )
