"""Test the graph analyses against dense linear algebra and sequential reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.building import make_df, collect_sorted
from tests.comparing import connect
from tests.test_baskets import CODES, make_mixed_baskets
from tillroll.graph.components import connected_components
from tillroll.queries.shared_sql import BASE_CTES

GRAPH_CASES = {
    "one pair": [["a", "b"], ["alone"]],
    "star and path": [["hub", leaf] for leaf in "abcde"]
    + [[f"p{i}", f"p{i + 1}"] for i in range(7)],
    "linked triangles": [CODES[i : i + 3] for i in range(0, 18, 3)]
    + [CODES[i : i + 2] for i in range(2, 17, 3)],
    "giants alone": [CODES[:25], CODES[24:45], CODES[44:]],
    "giants among small baskets": make_mixed_baskets(2),
}


def weight_matrix(baskets) -> tuple[list[str], np.ndarray]:
    baskets = [set(codes) for codes in baskets if len(set(codes)) > 1]
    codes = sorted(set().union(*baskets))
    incidence = np.array(
        [[code in basket for code in codes] for basket in baskets], dtype=float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    return codes, weights


def load_baskets(tables_dir: str) -> list[list[str]]:
    statement = f"{BASE_CTES} SELECT list(stock_code) FROM baskets GROUP BY invoice_no"
    return [codes for (codes,) in connect(tables_dir).sql(statement).fetchall()]


def assert_is_page_rank(result, baskets) -> None:
    codes, weights = weight_matrix(baskets)
    strength = weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * weights / strength,
        np.full(len(codes), 0.15 / len(codes)),
    )
    rows = collect_sorted(result)
    assert [row[:3] for row in rows] == list(
        zip(codes, (weights > 0).sum(axis=0), strength)
    )
    np.testing.assert_allclose([row[3] for row in rows], expected, rtol=1e-9)


def modularity_matrix(weights: np.ndarray) -> np.ndarray:
    """Return each node pair's contribution to modularity when both are in the same community."""
    strength = weights.sum(axis=0)
    return (weights - np.outer(strength, strength) / strength.sum()) / strength.sum()


def sequential_louvain_modularity(contributions: np.ndarray) -> float:
    labels = np.arange(len(contributions))
    moved = True
    while moved:
        moved = False
        for node, row in enumerate(contributions):
            gains = np.bincount(labels, row)
            gains[labels[node]] -= row[node]
            if gains.max() > gains[labels[node]] + 1e-15:
                labels[node], moved = gains.argmax(), True
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    if membership.shape[1] == len(contributions):
        return np.trace(contributions)
    return sequential_louvain_modularity(membership.T @ contributions @ membership)


def assert_community_quality(result, baskets) -> None:
    codes, weights = weight_matrix(baskets)
    actual_codes, labels, sizes = zip(*collect_sorted(result))
    assert list(actual_codes) == codes
    assert all(label == codes[labels.index(label)] for label in labels)
    assert list(sizes) == [Counter(labels)[label] for label in labels]
    contributions = modularity_matrix(weights)
    modularity = contributions[np.equal.outer(np.array(labels), np.array(labels))].sum()
    assert modularity >= 0.9 * sequential_louvain_modularity(contributions) - 1e-12


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled = random.Random(0).sample(range(300, 600), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(600, 999)),
        (1000, 1000),
        (1, 0),
    ]
    roots = dict(connected_components(make_df(spark, edges, "a int, b int")).collect())
    assert roots == {
        node: min(node // 300 * 300, 600)
        for node in range(1000)
        if node not in (0, 300, 600)
    }
