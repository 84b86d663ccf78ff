"""Prefix filtering with k-wise signatures, based on Wang et al. (2016). Matching sets always share a signature.

Tokens (shingles) are sorted by ascending frequency. A rare token is a signature on its own. Tokens
in the frequent classes are hashed into groups, and any k tokens from one group form a signature,
which is far more selective than a single token. Two sets can share k - 1 tokens of a group without
sharing a signature, so only tokens after a group's first k - 1 count towards coverage. The prefix
is extended until it covers more tokens than a matching set can be missing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.runs import positions_in_runs, unpack_runs
from tillroll.llm.shingles import Similarity, mix64
from tillroll.llm.workers import map_slices

# Tokens with document frequency up to 2**4 are used singly, up to 2**10 in pairs, and above that in triples.
CLASS_LEVELS = (4, 10)


def _prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, num_groups: int, coverage: int
):
    """Return the signatures of the prefix covering ``coverage`` tokens, and the coverage before each one's last token."""
    if not num_groups or levels[coverage - 1] <= CLASS_LEVELS[0]:
        return tokens[:coverage], np.arange(coverage)
    arity = np.searchsorted(CLASS_LEVELS, levels) + 1
    group_ids = arity * num_groups + (mix64(tokens) % num_groups).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = positions_in_runs(np.unique(group_ids, return_counts=True)[1])
    covered = np.sort(group_order[rank_in_group >= arity[group_order] - 1])[:coverage]

    # Build combinations by extending each covered token with earlier tokens from its group, one at a time.
    positions = np.argsort(group_order)[covered]
    prior_coverage = np.arange(len(covered))
    hashes = tokens[covered]
    results = []
    for size in range(1, len(CLASS_LEVELS) + 2):
        is_complete = arity[covered[prior_coverage]] == size
        results.append((hashes[is_complete], prior_coverage[is_complete]))
        num_extensions = np.where(is_complete, 0, rank_in_group[positions])
        positions = (
            np.repeat(positions, num_extensions) - 1 - positions_in_runs(num_extensions)
        )
        prior_coverage = np.repeat(prior_coverage, num_extensions)
        hashes = (
            mix64(np.repeat(hashes, num_extensions)) + tokens[group_order[positions]]
        )
    return tuple(map(np.concatenate, zip(*results)))


def set_signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, similarity: Similarity
):
    """Return a set's signatures and the ``reach`` of each, given its sorted shared tokens.

    If a signature is the first that two sets share, each set lacks the other's preceding covered
    tokens. This gives an upper bound on the size of a matching set, called the reach.

    Pairs are matched in the smaller set's power-of-two size bucket, so sets of very different sizes
    never become candidates. The number of groups scales with the bucket, which keeps the number of
    combinations proportional to set size and leaves enough tokens to meet the required coverage.
    """
    num_unshared = size - len(tokens)
    min_overlap = similarity.least_overlap(size)
    uncovered_per_group = sum(range(len(CLASS_LEVELS) + 1))
    size_buckets = range(min_overlap.bit_length() - 1, size.bit_length())
    results = []
    for size_bucket in size_buckets:
        num_groups = (
            similarity.least_overlap(2**size_bucket) - 1
        ) // uncovered_per_group
        signatures, prior_coverage = _prefix_signatures(
            tokens, levels, num_groups, len(tokens) - min_overlap + 1
        )
        results.append((signatures + size_bucket, prior_coverage))
    signatures, prior_coverage = map(np.concatenate, zip(*results))
    return signatures, similarity.largest_partner(size, num_unshared + prior_coverage)


def signature_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index with one row per ``node`` and ``signature``, plus ``size``, ``reach`` and ``typical``.

    ``typical`` ranks sets by mean token frequency level. Among near-duplicates, the highest is the most central.
    """

    def index_batch(batch: pa.RecordBatch) -> dict:
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        levels = unpack_runs(batch["levels"], np.uint8)
        rows = zip(unpack_runs(batch["shingles"], np.uint64), levels, sizes.tolist())
        signatures, max_match_sizes = zip(
            *(set_signatures(*row, similarity) for row in rows)
        )
        mean_level = (
            np.array([int(node_levels.sum()) << 16 for node_levels in levels]) // sizes
        )
        centrality = (mean_level << 32) | (mix64(nodes.view(np.uint64)) >> 32).view(
            np.int64
        )
        counts = [len(node_signatures) for node_signatures in signatures]
        return {
            "signature": np.concatenate(signatures).view(np.int64),
            "reach": np.concatenate(max_match_sizes),
            "node": np.repeat(nodes, counts),
            "size": np.repeat(sizes, counts),
            "typical": np.repeat(centrality, counts),
        }

    schema = "signature long, reach long, node long, size long, typical long"
    return map_slices(
        sets.select("node", "size", "shingles", "levels"),
        "shingles",
        index_batch,
        schema,
    )
