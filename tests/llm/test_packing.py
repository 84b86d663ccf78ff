"""Tests that check token pieces against the reference tokenizer and sequence packing against known optima."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tillroll.llm.configurations import (
    find_best_configuration,
    solve_fractional_cover,
    plan_sequences,
)
from tillroll.llm.packing import assemble_sequences, pack
from tillroll.llm.queries import pack_documents, packed_sequences
from tillroll.llm.tokens import tokenize_into_pieces, vocabulary_file
from tillroll.operators import ordering


def count_sequences(plan, histogram, capacity: int) -> int:
    packed_counts = Counter()
    for configuration, num_sequences in plan:
        assert 0 < sum(length * copies for length, copies in configuration) <= capacity
        for length, copies in configuration:
            packed_counts[length] += copies * num_sequences
    assert packed_counts == Counter(histogram)
    return sum(num_sequences for _, num_sequences in plan)


def assert_gapless(packed, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(20))
def test_pricing_finds_highest_value_configuration(seed):
    rng = random.Random(seed)
    prices = np.zeros(31)
    counts = np.zeros(31, int)
    lengths = rng.sample(range(1, 31), 6)
    prices[lengths], counts[lengths] = [rng.random() for _ in lengths], rng.choices(
        [1, 2, 3], k=6
    )
    candidates = np.array(
        list(product(*[range(count + 1) for count in counts[lengths]]))
    )
    best_value = (candidates @ prices[lengths])[candidates @ lengths <= 30].max()
    assert sum(
        prices[length] * copies
        for length, copies in find_best_configuration(prices, counts)
    ) == pytest.approx(best_value)


@pytest.mark.parametrize("gap", [0, 0.01])
@pytest.mark.parametrize("shortest", [1, 60, 130])
def test_pricing_stays_within_optimality_gap_for_any_number_of_lengths(shortest, gap):
    rng = np.random.default_rng(shortest)
    lengths = np.arange(601)
    for _ in range(20):
        counts = rng.integers(0, 3, 601) * (lengths >= shortest)
        gaussian = np.exp(-(((lengths - rng.integers(150, 300)) / 30) ** 2))
        prices = (
            lengths
            * (1 + 0.2 * gaussian + 0.02 * rng.random(601))
            * (counts > 0)
            * (lengths < 290)
        )
        best_values = np.zeros(601)
        for length in np.repeat(lengths, counts):
            best_values[length:] = np.maximum(
                best_values[length:], best_values[:-length] + prices[length]
            )
        selected_lengths, copies = np.array(
            find_best_configuration(prices, counts, gap)
        ).T
        assert selected_lengths @ copies <= 600 and all(
            copies <= counts[selected_lengths]
        )
        assert prices[selected_lengths] @ copies * (1 + gap) >= best_values[-1] - 1e-9


def test_fractional_solution_covers_every_length_and_is_near_optimal():
    histogram = {50: 300, 34: 300, 21: 300, 14: 300}
    solution = solve_fractional_cover(histogram, 100, rate=0.05)
    for length, count in histogram.items():
        covered = sum(
            dict(configuration).get(length, 0) * weight
            for configuration, weight in solution.items()
        )
        assert covered == pytest.approx(count)
    assert sum(solution.values()) <= 1.04 * 357


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    assert (
        count_sequences(plan_sequences(histogram, 1000), histogram, 1000)
        <= 9.001 * 10**9
    )


def test_short_pieces_are_packed_with_long_ones_even_if_they_fill_a_sequence_alone():
    histogram = {70: 10_000, 25: 10_000}
    assert count_sequences(plan_sequences(histogram, 100), histogram, 100) <= 10_050


def test_uniform_lengths_pack_with_minimal_padding():
    histogram = dict.fromkeys(range(1, 2048), 200)
    assert (
        count_sequences(plan_sequences(histogram, 2048), histogram, 2048)
        <= 2047 * 100 * 1.001
    )


@pytest.mark.parametrize("pieces", [1, 30, 3000, 300_000])
def test_lognormal_lengths_pack_with_minimal_padding(pieces):
    lengths = (
        np.random.default_rng(pieces).lognormal(3.7, 1, pieces).astype(int) % 256 + 1
    )
    histogram = Counter(lengths.tolist())
    assert (
        count_sequences(plan_sequences(histogram, 256), histogram, 256)
        <= lengths.sum() / 256 * 1.001 + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_tokenizer_ids(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|>ΟΔΟΣ ́x\x1c \x85y"]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = [
            (start, ids[start : start + 601]) for start in range(0, len(ids), 601)
        ]
        expected += [
            (doc_id, start // 601, start, len(piece), piece.tobytes())
            for start, piece in pieces
        ]
    assert (
        collect_sorted(
            tokenize_into_pieces(
                make_documents(spark, texts), vocabulary_file(name), 601, 1, by_word
            )
        )
        == expected
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, split_up):
    docs = make_documents(
        spark,
        [random_text(seed, seed % 70) for seed in range(200)]
        + ["the same short text"] * 100,
    )
    packed = pack(
        tokenize_into_pieces(docs, vocabulary_file("word_bpe_49k.json"), 64, 1), 64
    )
    pieces = collect_sorted(packed, "sequence_id", "offset", "length", "ids")
    assert (
        assert_gapless(packed, 64) <= sum(length for _, _, length, _ in pieces) / 64 + 2
    )
    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    assert all(
        sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
        for sequence_id, offset, length, ids in pieces
    )


def test_duplicate_pieces_are_numbered_across_multiple_partitions(
    spark, split_up, monkeypatch
):
    original_number_runs = ordering.number_runs
    partition_sizes = []

    def number_runs_spy(partitioned, *args):
        partition_sizes.extend(
            count
            for _, count in collect_sorted(
                partitioned.groupBy(F.spark_partition_id()).count()
            )
        )
        return original_number_runs(partitioned, *args)

    monkeypatch.setattr(ordering, "number_runs", number_runs_spy)
    packed = pack(
        make_df(spark, [(None, 0, 5)] * 3000, "doc_id long, piece int, length int"), 10
    )
    assert assert_gapless(packed, 10) == 1500 and max(partition_sizes) < 1500


def test_handles_edge_case_pieces(spark):
    rows = [
        (1, 0, 6, "a"),
        (1, 0, 6, "a"),
        (None, None, 4, "b"),
        (2, 0, None, "c"),
        (3, 0, 0, "d"),
    ]
    pieces = make_df(spark, rows, "doc_id long, piece int, length int, position string")
    packed = pack(
        pieces.withColumns(
            {
                "offset": pieces.position,
                "row": pieces.position,
                "_metadata": pieces.piece,
            }
        ),
        10,
    )
    assert collect_sorted(
        packed.filter("sequence_id IS NULL"), "position", "offset"
    ) == [("c", None), ("d", None)]
    assert assert_gapless(packed.dropna(subset="sequence_id"), 10) == 2
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack(pieces, 5)


def test_packs_typical_edge_case_and_empty_tables(
    spark, small_tables, odd_docs, empty_corpus
):
    for packed, expected_doc_count in (
        (packed_sequences(spark, small_tables), None),
        (pack_documents(odd_docs), odd_docs.count()),
    ):
        num_tokens = sum(length for (length,) in collect_sorted(packed, "length"))
        assert assert_gapless(packed, 4096) <= num_tokens // 4096 + 2
        assert expected_doc_count in (None, packed.filter("piece = 0").count())
    assert packed_sequences(spark, empty_corpus).collect() == []
