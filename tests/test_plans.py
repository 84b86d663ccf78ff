"""Test the physical plan properties that the operators rely on at scale."""

import re

import pytest

from tests.building import session_settings
from tests.comparing import physical_plan
from tillroll.operators.value import aov_clv_summary
from tillroll.queries import activity, charts, returns
from tillroll.queries.inputs import load_sales


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(aov_clv_summary(load_sales(spark, small_tables)))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(customer_id)",
            "GreaterThan(quantity",
            "GreaterThan(unit_price",
        )
    )
    assert not any(
        name in read_schema for name in ("stock_code", "description", "invoice_date")
    )


def test_dropping_undated_lines_does_not_parse_dates_twice(spark, small_tables):
    assert (
        physical_plan(activity.peak_slots_by_country(spark, small_tables)).count(
            "regexp_replace"
        )
        == 1
    )


def test_description_regex_runs_after_aggregation(spark, small_tables):
    post_shuffle, pre_shuffle = physical_plan(
        returns.product_volumes(spark, small_tables)
    ).split("Exchange")
    assert "RLIKE" in post_shuffle and "RLIKE" not in pre_shuffle


def test_top_n_avoids_global_sort(spark, small_tables):
    plan = physical_plan(charts.top_product_pairs(spark, small_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_histogram_scans_invoices_once(spark, small_tables):
    histogram = charts.aov_histogram(spark, small_tables)
    histogram.collect()
    assert "ReusedExchange" in physical_plan(histogram)
