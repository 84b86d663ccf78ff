"""Tests that check the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.building import make_df, collect_sorted
from tests.comparing import check_concurrently
from tests.llm.corpus import make_documents, replace_random_words, random_text
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillroll.llm.shingles import Similarity, assign_chunks
from tillroll.llm.signatures import set_signatures


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_pairs(sets: list[frozenset], threshold: float) -> list[tuple]:
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def brute_force_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    components = list(range(num_nodes))
    for a, b, *_ in edges:
        merged = sorted((components[a], components[b]))
        components = [
            merged[0] if component == merged[1] else component
            for component in components
        ]
    return components


def make_overlapping_texts() -> list[str | None]:
    """Build a shuffled list of texts with different kinds of overlap.

    Includes a large group of near-duplicates around the threshold, a chain of successive edits,
    texts with a shared passage, exact duplicates and short texts.
    """
    base = random_text("base", 150)
    passage = random_text("passage", 60)
    chain = [random_text("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(120)] + chain
    texts += [
        replace_random_words(replace_random_words(base, seed, 6), -seed, 1)
        for seed in (6, 13, 20)
    ]
    texts += [f"{passage} {random_text(seed, seed)}" for seed in range(40)]
    texts += [
        random_text("copy", 30),
        random_text("copy", 30).upper(),
        "a b",
        "A\tb",
        "a b c",
        "É",
        "é",
        None,
        "",
        " ",
        "",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(0)
    similarity = Similarity(4, threshold)
    num_matches = 0
    for _ in range(1500):
        num_tokens = rng.choice([2, 5, 9, 18, 35, 70, 270])
        tokens = rng.integers(2**64, size=num_tokens, dtype=np.uint64)
        levels = np.sort(
            rng.choice(rng.choice([1, 4, 5, 10, 11, 30], 3), num_tokens)
        ).astype(np.uint8)
        masks = [
            rng.random(num_tokens) >= rng.random() * (1 - threshold) * 0.7 for _ in "ab"
        ]
        sizes = [
            int(mask.sum() + rng.integers(1 + num_tokens * (1 - threshold) // 3))
            for mask in masks
        ]
        overlap = int((masks[0] & masks[1]).sum())
        if overlap and similarity.links(overlap, sum(sizes) - overlap):
            left, right = (
                set_signatures(tokens[mask], levels[mask], size, similarity)
                for mask, size in zip(masks, sizes)
            )
            assert set(left[0][left[1] >= sizes[1]]) & set(
                right[0][right[1] >= sizes[0]]
            )
            num_matches += 1
    assert num_matches > 300


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = np.random.default_rng(1).integers(2**64, size=199, dtype=np.uint64)
    for level, expected in ((2, 1), (8, 0), (20, 0)):
        sets = tokens[:100], np.append(tokens[:1], tokens[100:])
        left, right = (
            set_signatures(token_set, np.full(100, level, np.uint8), 100, Similarity())[
                0
            ]
            for token_set in sets
        )
        assert len(set(left) & set(right)) == expected


def test_large_superset_shares_no_signature_with_small_subset():
    tokens = np.random.default_rng(2).integers(2**64, size=1000, dtype=np.uint64)
    subset, superset = (
        set_signatures(tokens[:size], np.ones(size, np.uint8), size, Similarity())
        for size in (100, 1000)
    )
    assert set(subset[0]).isdisjoint(superset[0])


def test_groups_match_brute_force_connected_components(spark, split_up):
    texts = make_overlapping_texts()

    def check(case: tuple) -> None:
        width, threshold, tile_sets = case
        sets = [shingles(text, width) for text in texts]
        components = brute_force_components(
            len(texts), brute_force_pairs(sets, threshold)
        )
        groups = near_duplicate_groups(
            make_documents(spark, texts), Similarity(width, threshold), tile_sets
        )
        assert collect_sorted(groups) == list(
            zip(range(len(texts)), map(len, sets), components)
        )

    check_concurrently(
        check, [(4, 0.85, 512), (4, 0.85, 7), (5, 0.8, 20), (1, 0.5, 30), (3, 1.0, 5)]
    )


def test_similar_pairs_match_brute_force_on_distinct_sets(spark, split_up):
    texts = make_overlapping_texts()
    sets = [shingles(text, 5) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs, members = similar_pairs(make_documents(spark, texts), tile_sets=16)
    assert collect_sorted(members) == list(enumerate(representatives))
    assert collect_sorted(pairs) == [
        pair
        for pair in brute_force_pairs(sets, 0.8)
        if set(pair[:2]) <= set(representatives)
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    docs = make_documents(
        spark,
        [
            make_text("a", 20),
            make_text("a", 17),
            make_text("b", 200),
            make_text("b", 169),
        ],
    )
    groups = near_duplicate_groups(docs, Similarity(4, 0.85))
    assert collect_sorted(groups) == [(0, 20, 0), (1, 17, 0), (2, 200, 2), (3, 169, 3)]


def test_thousands_of_near_duplicates_form_one_group(spark):
    base = random_text("popular", 200)
    groups = near_duplicate_groups(
        make_documents(
            spark,
            [replace_random_words(base, seed, 1) for seed in range(4000)]
            + [base] * 2000,
        )
    )
    assert collect_sorted(groups.groupBy("component_id").count()) == [(0, 6000)]


def test_sparsely_connected_near_duplicates_are_grouped_across_tiles(spark):
    base = random_text("sparse", 60)
    texts = [replace_random_words(base, seed, 2) for seed in range(400)]
    components = brute_force_components(
        400, brute_force_pairs([shingles(text, 4) for text in texts], 0.72)
    )
    assert 20 < len(set(components)) < 300
    groups = near_duplicate_groups(
        make_documents(spark, texts), Similarity(4, 0.72), tile_sets=8
    )
    assert collect_sorted(groups, "doc_id", "component_id") == list(
        enumerate(components)
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "d e f g h i"),
        (7, "d e f g h i"),
        (3, "a b c"),
        (None, "a b c"),
    ]
    groups = near_duplicate_groups(make_df(spark, rows, "doc_id long, text string"))
    assert collect_sorted(groups) == [
        (None, 1, None),
        (3, 1, 3),
        (5, 1, 3),
        (5, 2, 3),
        (7, 2, 3),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_chunks(spark, split_up, doc_id):
    rows = [(doc_id, random_text("repeated", 10))] * 2000 + [
        (i, random_text(i, 10)) for i in range(500)
    ]
    docs = make_df(spark, rows, "doc_id long, text string")
    chunked, num_chunks = assign_chunks(docs, chunk_bytes=20_000)
    assert collect_sorted(chunked, "doc_id", "text") == collect_sorted(docs)
    assert (
        max(count for _, count in collect_sorted(chunked.groupBy("chunk").count()))
        < 1.5 * len(rows) / num_chunks
    )


def test_duplicate_rows_split_across_chunks_all_get_same_group(spark):
    long_text = random_text("repeated", 20_000)
    docs = make_df(
        spark,
        [(9, long_text)] * 100
        + [(4, replace_random_words(long_text, 0, 3)), (5, "other")],
        "doc_id long, text string",
    )
    assert collect_sorted(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (4, 4),
        (5, 5),
        *[(9, 4)] * 100,
    ]


def test_drop_near_duplicates_preserves_other_rows_and_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted(deduplicated) == [
        row for row in collect_sorted(odd_docs) if row[0] not in (4, 12, 2**63 - 1)
    ]
