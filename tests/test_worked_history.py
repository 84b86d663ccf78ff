"""Test the time-based analyses against hand-calculated results for a synthetic history ending on 9 April."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tests.building import make_df, make_line, collect_sorted, make_typed_lines
from tillroll.functions.csv_fields import HEADER
from tillroll.operators import (
    affinity,
    assortment,
    cadence,
    exports,
    growth,
    profile,
    returns,
    rfm,
    rule_tables,
    value,
)
from tillroll.operators.prepare import product_lines, sales_lines
from tillroll.queries.inputs import load_sales

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
# Invoice, customer, country, day, code, quantity and price.
HISTORY = [
    ("1", 1, "UK", "1/10", "A", 100, 1),
    ("1", 1, "UK", "1/10", "B", 10, 2),
    ("2", 2, "UK", "1/20", "A", 20, 1),
    ("3", 1, "UK", "2/9", "A", 60, 2),
    ("3", 1, "UK", "2/9", None, 1, 5),
    ("C7", 1, "UK", "2/12", "A", -11, 2),
    ("4", 3, "France", "2/19", "A", 20, 2),
    ("4", 3, "France", "2/19", "C", 10, 3),
    ("C8", 2, "UK", "4/1", "B", -8, 2),
    ("5", 2, "UK", "4/9", "B", 5, 2),
    ("6", 1, "France", "4/9", "A", 10, 2),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (
            invoice,
            code,
            "MUG",
            quantity,
            f"{day}/2024 0:00",
            Decimal(price),
            customer,
            country,
        )
        for invoice, customer, country, day, code, quantity, price in HISTORY
    ]
    return make_typed_lines(spark, rows)


@pytest.fixture(scope="module")
def sales(lines):
    return sales_lines(lines)


def test_revenue_bridge(sales):
    assert collect_sorted(growth.revenue_bridge(sales)) == [
        (JAN, True, 0, 0, 0, 140, 0, 0, 140),
        (FEB, True, 140, approx(-40), approx(80), 30, -20, 5, 195),
        (MAR, True, 195, 0, 0, 0, -190, -5, 0),
        (APR, False, 0, 0, 0, 30, 0, 0, 30),
    ]


def test_revenue_bridge_reconciles_with_monthly_rollup(spark, medium_tables):
    sales = load_sales(spark, medium_tables)
    bridge = collect_sorted(growth.revenue_bridge(sales))
    rollup = (
        value.monthly_country_rollup(sales)
        .dropna(subset="month_start")
        .groupBy("month_start")
        .max("revenue")
    )
    assert [(row[0], row[-1]) for row in bridge] == collect_sorted(rollup)
    assert [sum(row[2:-1]) for row in bridge] == approx([row[-1] for row in bridge])


def test_customer_growth(sales):
    assert collect_sorted(growth.customer_growth(sales)) == [
        (JAN, True, "new", 2, 140, 0),
        (FEB, True, "lapsed", 1, 0, 20),
        (FEB, True, "new", 1, 70, 0),
        (FEB, True, "retained", 1, 125, 120),
        (MAR, True, "lapsed", 2, 0, 195),
        (APR, False, "reactivated", 2, 30, 0),
    ]


def test_product_classes_exclude_incomplete_month_from_variation(spark, sales):
    new_product_sales = make_typed_lines(
        spark, [make_line(stock_code="N", quantity=15, invoice_date="4/2/2024 9:00")]
    )
    assert collect_sorted(
        assortment.product_classes(sales.union(new_product_sales))
    ) == [
        ("A", 1, 300, 0.8, "A", approx(0.56**0.5), "Y"),
        ("B", 2, 30, 0.88, "B", approx(2**0.5), "Z"),
        ("C", 3, 30, 0.96, "B", 1, "Y"),
        ("N", 4, 15, 1, "C", None, None),
    ]


def test_repurchase_survival(sales):
    assert collect_sorted(cadence.repurchase_survival(sales)) == [
        (1, 30, 1, 0, 3, approx(1 / 3)),
        (1, 50, 0, 1, 2, approx(1 / 3)),
        (1, 80, 1, 0, 1, 1),
        (2, 0, 0, 1, 2, 0),
        (2, 60, 1, 0, 1, 1),
        (3, 0, 0, 1, 1, 0),
    ]


def test_cohort_value(sales):
    assert collect_sorted(value.cohort_value(sales)) == [
        (JAN, 0, 2, 2, 1, 140, 70),
        (JAN, 1, 2, 1, 0.5, 125, 132.5),
        (JAN, 3, 2, 2, 1, 30, 147.5),
        (FEB, 0, 1, 1, 1, 70, 70),
    ]


def test_rfm_by_country(sales):
    scored = rfm.rfm_segmentation(sales, by=["country"])
    assert collect_sorted(
        scored, "country", "customer_id", *rfm.METRICS, *rfm.SCORES
    ) == [
        ("France", 1, 0, 1, 20, 1, 1, 2),
        ("France", 3, 50, 1, 70, 2, 2, 1),
        ("UK", 1, 60, 2, 245, 2, 1, 1),
        ("UK", 2, 0, 2, 30, 1, 2, 2),
    ]


def test_rfm_migration(sales):
    q1_rows = [(JAN, None, score, 1) for score in (4, 6, 8)]
    q2_rows = [(APR, 4, 3, 1), (APR, 6, 8, 1), (APR, 8, 7, 1)]
    assert collect_sorted(rfm.rfm_migration(sales)) == q1_rows + q2_rows


def test_customer_profile(lines):
    assert collect_sorted(profile.customer_profile(lines)) == [
        (1, 0, 3, 265, "111", 265 / 3, 45, "France", "A", 11),
        (2, 0, 2, 30, "223", 15, 80, "UK", "A", 8),
        (3, 50, 1, 70, "332", 70, None, "France", "A", 0),
    ]


def test_returns(lines):
    assert collect_sorted(returns.match_returns_to_sales(lines)) == [
        ("C7", 1, "A", 11, datetime(2024, 2, 12), "3", datetime(2024, 2, 9), 3),
        ("C8", 2, "B", 8, datetime(2024, 4, 1), None, None, None),
    ]
    assert collect_sorted(returns.excess_returns(lines)) == [(2, "B", 5, 8, 8, APR)]
    trend = collect_sorted(returns.return_rate_trend(lines))
    assert trend == [("A", "MUG", JAN, 120, 0, 0), ("A", "MUG", FEB, 200, 11, 11 / 201)]


def test_cross_sell_offers_and_next_order_affinity(sales):
    assert collect_sorted(affinity.cross_sell_offers(sales)) == [
        (1, 1, "C", 1),
        (2, 1, "C", 1),
        (3, 1, "B", 1),
    ]
    transitions = collect_sorted(affinity.next_order_affinity(sales, min_steps=1))
    assert transitions == [("A", "A", 2, 1), ("A", "B", 1, 1), ("B", "A", 1, 1)]


def test_rule_audit(spark, lines):
    rules = [
        (1, "code", "B"),
        (2, "prefix", "b"),
        (3, "code", "C"),
        (4, "code", "a"),
        (5, "keyword", "STAMP"),
    ]
    rule_table = make_df(
        spark, rules, "rule_id long, rule_kind string, rule_text string"
    )
    postage = make_typed_lines(
        spark, [make_line(stock_code="POST", description="Stamps")]
    )
    audit = rule_tables.audit_rule_table(lines.union(postage), rule_table)
    assert [row[3:] for row in collect_sorted(audit)] == [
        (3, 3, 0),
        (3, 3, 0),
        (1, 1, 1),
        (0, 0, 0),
        (1, 0, 0),
    ]


def test_type_inference(spark):
    csv_lines = [HEADER, "1,9940D,,2,x,1,3000000000,UK", "2,7,,-3,,2.5,4", ""]
    rows = [("a.csv", *row) for row in enumerate(csv_lines, 1)]
    raw = make_df(spark, rows, "file_name string, line_no long, raw_text string")
    _, types, non_null_counts = zip(
        *collect_sorted(
            exports.infer_export_types(raw), "column_no", "inferred_type", "filled"
        )
    )
    assert types == (
        "int",
        "string",
        "string",
        "int",
        "string",
        "double",
        "bigint",
        "string",
    )
    assert non_null_counts == (2, 2, 0, 2, 1, 2, 2, 1)


def test_default_rules_filter_out_non_product_lines(spark):
    excluded_codes = [
        "D",
        "M",
        "DOT",
        "S",
        "Gift_1",
        "POSTER7",
        "bank x",
        "AMAZONFEES",
        "Fee2",
        "cruk1",
    ]
    keywords = [
        "manual",
        "adjust",
        "error",
        "test",
        "wrongly coded",
        "incorrectly credited",
        "broken",
        "found",
    ]
    keywords += ["thrown away", "gift card", "postage", "bank charge"]
    product_codes = ["DOTS", "amazon", "giftwrap", "m", "xpost"]
    rows = [make_line(stock_code=code) for code in excluded_codes + product_codes]
    rows += [make_line(description=f"A{keyword.upper()}S") for keyword in keywords]
    assert collect_sorted(
        product_lines(make_typed_lines(spark, rows)), "stock_code"
    ) == [(code,) for code in product_codes]
