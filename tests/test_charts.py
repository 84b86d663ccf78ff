"""Tests for histograms and density curves against NumPy, and for pair labels with legacy result schemas."""

import numpy as np
import pytest

from tests.building import make_df, collect_sorted
from tillroll.operators.charts import top_product_pairs, top_return_rates
from tillroll.operators.distributions import distribution


def compute_distribution(spark, values):
    return distribution(
        make_df(spark, [(value,) for value in values], "x double"), "x", 0, 100, 10
    )


@pytest.mark.parametrize(
    "kept",
    [[0.0, *np.random.default_rng(0).gamma(2, 7, 300), 100.0], [7.0, 7.0], [3.0]],
)
def test_histogram_matches_numpy(spark, kept):
    _, lower_edges, upper_edges, counts = zip(
        *collect_sorted(
            compute_distribution(spark, [*kept, None, -0.001, 100.001]).histogram()
        )
    )
    expected_counts, expected_edges = np.histogram(kept, bins=10)
    assert list(counts) == list(expected_counts)
    np.testing.assert_allclose([*lower_edges, upper_edges[-1]], expected_edges)


def test_density_matches_gaussian_kde_with_scotts_bandwidth(spark):
    samples = np.random.default_rng(1).integers(5, 60, 200).astype(float)
    _, grid, density, scaled = map(
        np.array,
        zip(
            *collect_sorted(
                compute_distribution(spark, [*samples, None, 500.0]).density()
            )
        ),
    )
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    kernels = np.exp(-(((grid[:, None] - samples) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(grid, np.linspace(samples.min(), samples.max(), 200))
    np.testing.assert_allclose(density, kernels.mean(axis=1))
    np.testing.assert_allclose(scaled, density * len(samples) * np.ptp(samples) / 10)


@pytest.mark.parametrize("values", [[], [5.0], [0.1, 0.1, 0.1]])
def test_density_is_empty_with_fewer_than_two_distinct_values(spark, values):
    assert compute_distribution(spark, values).density().collect() == []


@pytest.mark.parametrize(
    ("columns", "text"),
    [
        (["pair_label", "item_a_code", "item_b_code"], "STORED\n+ LABEL"),
        (
            ["item_a_code", "item_a_desc", "item_b_code", "item_b_desc"],
            "TEA + CAKE\n+ 20",
        ),
        (["item_a_code", "item_b_code"], "10\n+ 20"),
        (["item_a", "item_b"], "one\n+ two"),
        ([], "1"),
    ],
)
def test_pair_labels_fall_back_to_available_columns(spark, columns, text):
    column_names = [
        "pair_label",
        "item_a_code",
        "item_a_desc",
        "item_b_code",
        "item_b_desc",
        "item_a",
        "item_b",
    ]
    schema = (
        ", ".join(f"{name} string" for name in column_names) + ", purchase_count long"
    )
    pairs = make_df(
        spark,
        [("STORED + LABEL", "10", "TEA + CAKE", "20", None, "one", "two", 3)],
        schema,
    )
    assert collect_sorted(
        top_product_pairs(pairs.select(*columns, "purchase_count")), "pair_text"
    ) == [(text,)]


def test_top_return_rates_are_averaged_by_description(spark):
    rates = make_df(
        spark,
        [
            ("a", "MUG", 101, 0.5),
            ("b", "MUG", 101, 0.3),
            ("c", "MUG", 101, 0.1),
            ("d", "JUG", 100, 0.9),
        ],
        "stock_code string, description string, total_sold long, return_rate double",
    )
    assert collect_sorted(
        top_return_rates(rates, k=2), "stock_code", "rate_label", "description_rate"
    ) == [
        ("a", "50%", 0.4),
        ("b", "30%", 0.4),
    ]
