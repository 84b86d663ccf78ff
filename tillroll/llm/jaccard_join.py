"""Exact Jaccard similarity self-join of documents on word shingles, and connected components of the matches.

1. Shingles are counted, sets with too few shared shingles to match are pruned, and identical sets become one node.
2. Nodes are indexed by token-combination prefixes (:mod:`tillroll.llm.signatures`).
3. The most typical node for a signature is its leader, and signatures with the same leader form a cell.
   Every candidate pair therefore shares a cell, and candidate pairs are never materialized as rows.
4. Cells are split into tiles of bounded size, in which full sets are compared as bitmaps.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.graph.components import connected_components
from tillroll.llm.runs import unpack_runs
from tillroll.llm.shingles import Similarity, shared_shingles
from tillroll.llm.signatures import signature_index
from tillroll.operators.layout import repartition_for_fanout, with_group_totals
from tillroll.session import default_settings
from tillroll.sources.scratch import materialize, release

# Target number of sets per tile. Each set counts as ceil(size / SHINGLES_PER_SET) sets.
TILE_SETS = 512
SHINGLES_PER_SET = 1024
# Number of tiles that unconnected sets are compared with in the first round, and its growth factor per round.
INITIAL_BLOCK_SIZE = 8

# Every step is materialized, so its shuffle files can be cleaned up without waiting for garbage collection.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class _Bitmaps:
    """Bitmap encoding of a tile's sets, with one bit per shingle that occurs in at least two of them."""

    def __init__(self, table: pa.Table):
        sets = unpack_runs(table["shingles"], np.uint64)
        _, shingle_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[shingle_ids]
        bit_indices = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]].astype(
            np.uint64
        )
        set_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )[is_shared]
        self.bits = np.zeros(
            (len(sets), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bits,
            (set_indices, bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63),
        )
        self.nodes = table["node"].to_numpy()
        self.sizes = table["size"].to_numpy()

    def overlap(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at index ``probe`` with each of ``candidates``."""
        intersections = np.bitwise_count(self.bits[candidates] & self.bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        return intersections, self.sizes[candidates] + self.sizes[probe] - intersections


def _find_local_roots(table: pa.Table, similarity: Similarity) -> pa.Table:
    """Label each row with the ``root`` of its task-local component. The leader is always its component's root.

    Each ``probing`` set is compared with all sets not yet connected to it.
    """
    bitmaps = _Bitmaps(table)
    leader = table["leader"][0].as_py()
    roots = bitmaps.nodes.copy()
    unvisited = np.ones(len(table), bool)
    for probe in np.flatnonzero(table["probing"].to_numpy()):
        unvisited[probe] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[probe]))
        if len(candidates) and len(
            matches := candidates[similarity.links(*bitmaps.overlap(probe, candidates))]
        ):
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = (
                leader if leader in merged_roots else merged_roots.min()
            )
    return table.drop_columns("shingles").append_column("root", pa.array(roots))


def _find_local_pairs(table: pa.Table, similarity: Similarity) -> pa.Table:
    """Find all matches between a ``probing`` set and a non-probing set with a higher ID."""
    bitmaps = _Bitmaps(table)
    is_probe = table["probing"].to_numpy()
    matches = [np.zeros((4, 0), np.int64)]
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (bitmaps.nodes > bitmaps.nodes[probe]))
        overlap = bitmaps.overlap(probe, candidates)
        pairs = np.stack(
            [
                np.full(len(candidates), bitmaps.nodes[probe]),
                bitmaps.nodes[candidates],
                *overlap,
            ]
        )
        matches.append(pairs[:, similarity.links(*overlap)])
    return pa.table(
        list(np.concatenate(matches, axis=1)),
        ["doc_a", "doc_b", "intersection", "union"],
    )


@contextmanager
def _generate_candidates(
    docs: DataFrame, similarity: Similarity
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield each document's ``size`` and ``node``, the nodes' shingle sets, and the cells without their leaders.

    The sets and cells are only valid within the context.
    """
    with default_settings(docs.sparkSession, _SPARK_CONF):
        shingled = materialize(shared_shingles(docs, similarity))
        keyed_docs = shingled.withColumn(
            "digest", F.when(F.col("doc_id").isNotNull(), F.col("digest"))
        )
        candidate_docs = keyed_docs.dropna(subset="digest")
        agg_exprs = [
            F.first(name).alias(name) for name in ("size", "shingles", "levels")
        ]
        sets = materialize(
            candidate_docs.groupBy("digest").agg(
                F.min("doc_id").alias("node"), *agg_exprs
            )
        )
        doc_nodes = materialize(
            candidate_docs.join(sets.select("digest", "node"), "digest")
            .select("doc_id", "size", "node")
            .union(
                keyed_docs.filter(F.col("digest").isNull()).select(
                    "doc_id", "size", "doc_id"
                )
            )
        )
        release(shingled)

        index = materialize(signature_index(sets, similarity))
        signature_stats = index.groupBy("signature").agg(
            F.count("*").alias("holders"),
            F.max_by("node", "typical").alias("leader"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        shared_signatures = materialize(signature_stats.filter(F.col("holders") > 1))
        size_filter = (F.col("reach") >= F.col("smallest")) & (
            F.col("size") <= F.col("farthest")
        )
        non_leaders = index.join(shared_signatures, "signature").filter(
            size_filter & (F.col("node") != F.col("leader"))
        )
        cells = materialize(non_leaders.select("leader", "node", "size").distinct())
        release(index, shared_signatures)
        # Near-duplicates compress so well that Spark would underestimate their size and broadcast them.
        yield doc_nodes, sets.select("node", "size", "shingles").hint("merge"), cells
        release(sets, cells)


def _assign_tiles(cells: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each (``leader``, ``node``) row to a ``tile`` by hash, and add the cell's number of ``tiles``."""
    num_tiles = F.ceil(
        F.sum(F.ceil(F.col("size") / SHINGLES_PER_SET)) / tile_sets
    ).alias("tiles")
    with_tile_counts = with_group_totals(
        cells.select("leader", "node", "size"), "leader", num_tiles
    )
    return with_tile_counts.select(
        "leader", "node", F.pmod(F.xxhash64("node"), "tiles").alias("tile"), "tiles"
    )


def _group_tile_pairs(
    probes: DataFrame, targets: DataFrame, sets: DataFrame
) -> GroupedData:
    """Group every tile of ``probes`` with every tile of ``targets`` in the same cell."""

    def replicate(df: DataFrame, other_df: DataFrame) -> DataFrame:
        tile_counts = materialize(
            other_df.select("leader", F.col("tiles").alias("other_tiles")).distinct()
        )
        other_tile = F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        return (
            df.join(tile_counts, "leader")
            .join(sets, "node")
            .withColumn("other_tile", other_tile)
        )

    group_keys = ["leader", "tile", "other_tile"]
    probe_rows = replicate(probes, targets).select(
        *group_keys, *sets.columns, F.lit(True).alias("probing")
    )
    target_rows = replicate(targets, probes).select(
        "leader", "other_tile", "tile", *sets.columns, F.lit(False)
    )
    return repartition_for_fanout(probe_rows.union(target_rows), *group_keys).groupBy(
        *group_keys
    )


def _find_roots_per_task(
    grouped: GroupedData, third_col: str, similarity: Similarity
) -> DataFrame:
    schema = f"leader long, tile long, {third_col} long, node long, size long, probing boolean, root long"
    return grouped.applyInArrow(
        lambda table: _find_local_roots(table, similarity), schema
    )


def _filter_unconnected(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows whose ``node`` and ``leader`` are in different components."""
    with_roots = members.drop("root").join(components, "node", "left")
    with_roots = with_roots.join(
        components.toDF("leader", "leader_root"), "leader", "left"
    )
    return materialize(
        with_roots.filter("coalesce(root, node) != coalesce(leader_root, leader)").drop(
            "leader_root"
        )
    )


def _find_components(
    doc_nodes: DataFrame,
    sets: DataFrame,
    cells: DataFrame,
    similarity: Similarity,
    tile_sets: int,
):
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    A large cell's leader is replicated to each of its tiles, which connects most near-duplicates in linear
    time. The remaining nodes are compared with exponentially growing blocks of tiles until they are also
    connected to the leader. Only nodes that never connect are compared with the whole cell.
    """
    members = _assign_tiles(cells, tile_sets)
    leaders = members.select(
        "leader", F.col("leader").alias("node"), "tile", "tiles"
    ).distinct()
    tiles = members.union(leaders).join(sets, "node").withColumn("probing", F.lit(True))
    tile_roots = materialize(
        _find_roots_per_task(tiles.groupBy("leader", "tile"), "tiles", similarity)
    )
    components = connected_components(
        doc_nodes.union(tile_roots.select("node", "root")).toDF("a", "b")
    )
    unconnected = tile_roots.filter(F.col("tiles") > 1)
    start = 0
    stop = INITIAL_BLOCK_SIZE
    while not (
        unconnected := _filter_unconnected(
            unconnected.filter(F.col("tiles") > start), components
        )
    ).isEmpty():
        block = members.filter(F.col("tile").between(start, stop - 1)).withColumns(
            {
                "tile": F.col("tile") - start,
                "tiles": F.least("tiles", F.lit(stop)) - start,
            }
        )
        block_roots = _find_roots_per_task(
            _group_tile_pairs(_assign_tiles(unconnected, tile_sets), block, sets),
            "other_tile",
            similarity,
        )
        components = connected_components(
            components.union(block_roots.select("node", "root")).toDF("a", "b")
        )
        start, stop = stop, stop * INITIAL_BLOCK_SIZE
    release(tile_roots)
    return components


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its component.

    A null text or one without words has no shingles and no matches. Rows with the same ``doc_id`` keep
    their own sizes but belong to one component. A row with a null ID matches nothing and has a null
    component. Extra columns are ignored.
    """
    with _generate_candidates(docs, similarity) as (doc_nodes, sets, cells):
        components = _find_components(
            doc_nodes.select("doc_id", "node"), sets, cells, similarity, tile_sets
        )
    return doc_nodes.join(components.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_sets: int = TILE_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has ``doc_a`` < ``doc_b`` with their ``intersection`` and ``union`` sizes;
    each set is identified by its smallest document ID. The second maps each ``doc_id`` to that
    ``representative``. Edge cases are handled as in :func:`near_duplicate_groups`, which is the better
    choice for large groups of near-duplicates because the number of pairs grows quadratically.
    """
    with _generate_candidates(docs, similarity) as (doc_nodes, sets, cells):
        leaders = sets.join(
            cells.select(F.col("leader").alias("node")), "node", "left_semi"
        )
        members = _assign_tiles(
            cells.union(leaders.select(F.col("node").alias("leader"), "node", "size")),
            tile_sets,
        )
        schema = "doc_a long, doc_b long, intersection long, union long"
        matches = _group_tile_pairs(members, members, sets).applyInArrow(
            lambda table: _find_local_pairs(table, similarity), schema
        )
        pairs = materialize(matches.distinct())
    return pairs, doc_nodes.select("doc_id", F.col("node").alias("representative"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or the smallest in its near-duplicate group, preserving all columns."""
    duplicates = near_duplicate_groups(docs, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicate_ids = materialize(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
