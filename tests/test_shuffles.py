"""Test that shuffle size in the basket analyses scales with the line count, not the much larger pair count."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import (
    make_basket_sales,
    make_df,
    make_line,
    collect_sorted,
    session_settings,
)
from tests.comparing import max_shuffle_size
from tests.test_baskets import brute_force_pair_counts, pack_invoice_baskets
from tillroll.graph.copurchase import build_copurchase_graph
from tillroll.models.recommendations import recommend
from tillroll.operators import affinity
from tillroll.operators.layout import PAIRS_PER_TASK_SETTING
from tillroll.queries import jobs

# Each basket shares half of its codes with the next one.
BASKETS = [
    [f"{i % 200:03d}" for i in range(start, start + 40)] for start in range(0, 200, 20)
]
LINES, PAIRS = 400, 5900


@pytest.fixture
def sales(spark):
    """Yield sales with the broadcast threshold set so low that Spark broadcasts no table automatically."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield make_basket_sales(spark, BASKETS)


def track_write_shuffles(
    monkeypatch, column: str, shuffle_filter: str = ""
) -> list[int]:
    """Return a list that records the :func:`max_shuffle_size` of each Parquet write containing ``column``."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        if column in writer._df.columns:
            sizes.append(max_shuffle_size(writer._df, shuffle_filter))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return sizes


def test_edges_stay_cached_until_last_use(sales):
    graph = build_copurchase_graph(sales)
    with graph.held():
        with graph.links():
            pass
        assert max_shuffle_size(graph.partner_counts()) == 0
    assert not graph.edges.storageLevel.useMemory


def test_product_affinity_does_not_shuffle_strings_per_pair(sales):
    pairs = affinity.product_affinity(sales)
    assert max_shuffle_size(pairs, "string") < PAIRS / 2
    assert len(pairs.collect()) == PAIRS


def test_skewed_item_is_counted_across_multiple_tasks(spark):
    baskets = [["bag", f"x{i % 30}", f"y{i % 7}"] for i in range(120)]
    sales = make_basket_sales(spark, baskets)
    expected = sorted(
        (*pair, count) for pair, count in brute_force_pair_counts(baskets).items()
    )
    with session_settings(spark, {PAIRS_PER_TASK_SETTING: "30"}):
        stripes = pack_invoice_baskets(sales).pair_stripes()
        assert len(set(collect_sorted(stripes.rows.filter("a = 'bag'"), "lane"))) == 37
        assert collect_sorted(stripes.counts("baskets")) == expected
        assert (
            collect_sorted(
                affinity.product_affinity(sales),
                "item_a_code",
                "item_b_code",
                "purchase_count",
            )
            == expected
        )


def test_report_job_does_not_shuffle_strings_per_pair(
    spark, sales, tmp_path, monkeypatch
):
    lines = [
        make_line(invoice_no=str(i), stock_code=code)
        for i, codes in enumerate(BASKETS)
        for code in codes
    ]
    make_df(spark, lines).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    shuffle_sizes = track_write_shuffles(monkeypatch, "pair_label", "string")
    points = jobs.build_chart_tables(spark, str(tmp_path))
    assert 0 < max(shuffle_sizes) < PAIRS / 2
    assert (
        collect_sorted(points.filter("chart = 'top_product_pairs'"), "amount")
        == [(2.0,)] * 15
    )


def test_product_pairs_does_not_shuffle_labels_or_strings_per_pair(sales):
    pairs = affinity.product_pairs(sales)
    assert max_shuffle_size(pairs, "string") < PAIRS / 2
    assert max_shuffle_size(pairs, "label") == 0
    assert {
        (a, b): count for a, _, b, _, count in pairs.collect()
    } == brute_force_pair_counts(BASKETS)


def test_product_pairs_shuffles_one_row_per_line_and_one_description_per_product(
    sales, monkeypatch
):
    description_shuffle_sizes = track_write_shuffles(monkeypatch, "items", "desc")
    pairs = affinity.product_pairs(sales)
    assert max_shuffle_size(pairs) == LINES
    assert max([*description_shuffle_sizes, max_shuffle_size(pairs, "desc")]) == 200


def test_description_shuffle_size_does_not_grow_with_partition_count(spark, sales):
    baseline_size = max_shuffle_size(affinity.product_pairs(sales), "desc")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert max_shuffle_size(affinity.product_pairs(sales), "desc") == baseline_size


def test_recommendations_shuffle_one_row_per_purchased_item(sales, monkeypatch):
    shuffle_sizes = track_write_shuffles(monkeypatch, "score", "customer_id")
    single_item_sales = sales.withColumn(
        "customer_id", F.xxhash64("invoice_no", "stock_code")
    )
    assert recommend(single_item_sales, k=1).count() == LINES
    assert max(shuffle_sizes) == LINES


def test_next_order_affinity_does_not_shuffle_a_row_per_transition(spark, sales):
    transitions = affinity.next_order_affinity(
        sales.withColumn("customer_id", F.lit(1)), min_steps=1
    )
    assert 0 < max_shuffle_size(transitions, "customer_id") <= LINES
    assert sum(row.step_count for row in transitions.collect()) == 9 * 40 * 40


def test_next_order_affinity_counts_repeat_customers_once(spark):
    sales = make_basket_sales(spark, [["bag", str(i)] for i in range(60)])
    with session_settings(spark, {PAIRS_PER_TASK_SETTING: "20"}):
        transitions = affinity.next_order_affinity(
            sales.withColumn("customer_id", F.col("customer_id") % 3)
        )
        assert collect_sorted(transitions) == [("bag", "bag", 57, 3)]
