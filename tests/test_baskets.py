"""Tests that tiling and oversized-basket handling do not change pair counts."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.building import make_basket_sales, collect_sorted, session_settings
from tillroll.operators.affinity import (
    top_affinity_candidates,
    next_order_affinity,
    product_affinity,
)
from tillroll.operators.baskets import Baskets, pack_baskets, min_support_count
from tillroll.operators.charts import top_product_pairs
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.similarity import similar_products, prefix_filter_pairs

CODES = [f"{i:02d}" for i in range(60)]


def make_mixed_baskets(seed: int) -> list[list[str]]:
    """Generate six large overlapping baskets and 60 small ones that draw from only half of the codes."""
    rng = random.Random(seed)
    large_baskets = [rng.sample(CODES, size) for size in (55, 40, 30, 20, 15, 12)]
    return large_baskets + [
        rng.choices(CODES[:30], k=rng.randint(1, 4)) for _ in range(60)
    ]


def pack_invoice_baskets(sales) -> Baskets:
    return pack_baskets(sales, "invoice_no", "stock_code")


def brute_force_pair_counts(baskets) -> Counter:
    return Counter(
        pair for codes in baskets for pair in combinations(sorted(set(codes)), 2)
    )


def wholesale_orders(spark):
    """Build ten orders of 30,000 codes each for one customer. Only the first two codes appear in every order."""
    code_expr = "lpad(if(id % 30000 < 2, id % 30000, id), 6, '0') AS stock_code"
    timestamp_expr = "timestamp_ntz '2024-01-02 09:00' AS invoice_ts"
    return spark.range(300_000).selectExpr(
        "string(id div 30000) AS invoice_no",
        code_expr,
        "1L AS customer_id",
        timestamp_expr,
    )


def test_single_basket_tiles_span_partitions_without_broadcast_or_aqe(spark, split_up):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tiles = pack_invoice_baskets(make_basket_sales(spark, [CODES])).tiles
    assert tiles.select(F.input_file_name()).distinct().count() == 3


@pytest.mark.parametrize("min_steps", [1, 3])
def test_next_order_affinity_with_large_baskets(spark, split_up, min_steps):
    baskets = make_mixed_baskets(3)[:10]
    sales = make_basket_sales(spark, baskets).withColumn(
        "customer_id", F.col("customer_id") % 2
    )
    transitions = {}
    for customer in (0, 1):
        for prev_basket, next_basket in pairwise(baskets[customer::2]):
            for pair in product(set(prev_basket), set(next_basket)):
                transitions.setdefault(pair, []).append(customer)
    expected = sorted(
        (*pair, len(customers), len(set(customers)))
        for pair, customers in transitions.items()
        if len(customers) >= min_steps
    )
    assert expected
    assert collect_sorted(next_order_affinity(sales, min_steps)) == expected


@pytest.mark.parametrize("first_try", [2, 12, 40])
def test_top_pairs_from_candidates_match_full_computation(spark, split_up, first_try):
    single_item_baskets = [[f"always alone {i}"] for i in range(3)] * 20
    sales = make_basket_sales(
        spark, make_mixed_baskets(4) + single_item_baskets + [["rare", "twin"]] * 6
    )
    top_pairs = top_product_pairs(
        top_affinity_candidates(sales, k=5, first_try=first_try), k=5
    )
    assert collect_sorted(top_pairs) == collect_sorted(
        top_product_pairs(product_affinity(sales), k=5)
    )


def test_finds_frequent_itemsets_of_any_size(spark, split_up):
    rng = random.Random(1)
    baskets = [CODES[:6]] * 3 + [
        rng.sample(CODES[:12], rng.randint(1, 8)) for _ in range(25)
    ]
    counts = Counter(
        itemset
        for codes in baskets
        for size in range(2, 9)
        for itemset in combinations(sorted(codes), size)
    )
    actual = frequent_itemsets(make_basket_sales(spark, baskets), min_count=3)
    assert collect_sorted(actual, "stock_codes", "purchase_count") == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 3
    )


def test_min_support_count_avoids_floating_point_error():
    assert [min_support_count(total, 0.07) for total in (0, 100, 101)] == [0, 7, 8]


@pytest.mark.parametrize(
    ("threshold", "min_buyers"), [(0.4, 10), (0.5, 1), (0.25, 4), (1.0, 2)]
)
def test_similar_products_matches_brute_force(spark, split_up, threshold, min_buyers):
    rng = random.Random(5)
    buyers = {
        code: {0, *rng.sample(range(30), rng.randint(0, 22))} for code in CODES[:40]
    }
    buyers["twin"] = buyers["00"]
    sales = make_basket_sales(
        spark,
        [
            [code for code in buyers if customer in buyers[code]]
            for customer in range(30)
        ],
    )
    expected = [
        (a, b, len(buyers[a] & buyers[b]), similarity)
        for a, b in combinations(
            sorted(code for code in buyers if len(buyers[code]) >= min_buyers), 2
        )
        if (similarity := len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]))
        >= threshold
    ]
    assert expected
    assert collect_sorted(similar_products(sales, threshold, min_buyers)) == expected


def test_prefix_filter_avoids_pair_explosion_from_wholesale_customers(spark):
    """Every product has the same ten wholesale buyers, plus twelve buyers shared with one other product."""
    customer_expr = (
        "if(id % 22 < 10, id % 22, (id div 44) * 22 + id % 22) AS customer_id"
    )
    for num_products in (1500, 3000):
        buyers = spark.range(22 * num_products).selectExpr(
            customer_expr, "string(id div 22) AS stock_code"
        )
        assert prefix_filter_pairs(buyers, 0.4, 10).count() == 6 * num_products
    assert collect_sorted(
        similar_products(buyers).groupBy("shared_buyers", "similarity").count()
    ) == [(22, 1.0, 1500)]
