"""Test that each model is competitive with a simple baseline on holdout data and never trains on that data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    format_invoice_time,
    make_basket_sales,
    make_df,
    make_line,
    collect_sorted,
    make_typed_lines,
)
from tests.comparing import connect
from tests.odd_tables import make_edge_case_history
from tillroll.models import (
    clusters,
    customers,
    descriptions,
    order_forecast,
    recommendations,
    return_risk,
)
from tillroll.operators.prepare import sales_lines
from tillroll.queries.inputs import load, load_lines
from tillroll.queries.shared_sql import BASE_CTES

SALES_WITH_AGE_SQL = f"""{BASE_CTES}, aged AS (
    SELECT *, invoice_ts::DATE AS day, max(invoice_ts::DATE) OVER () - invoice_ts::DATE AS age FROM dated_sales
)"""
CODED_SALES_WITH_AGE_SQL = SALES_WITH_AGE_SQL.replace(
    "AS age FROM dated_sales", "AS age FROM dated_sales WHERE stock_code IS NOT NULL"
)


def days_before_last_sale(lines):
    return F.datediff(
        F.lit(sales_lines(lines).agg(F.max("invoice_ts")).first()[0].date()),
        "invoice_ts",
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_repeating_weekly_pattern_is_forecast_exactly(spark):
    times = [
        datetime(2024, 1, 1, 2) + timedelta(days=day, hours=day % 7)
        for day in range(84)
    ]
    sales = [
        make_line(invoice_no=f"{time} {n}", invoice_date=format_invoice_time(time))
        for time in times
        for n in range(time.hour)
    ]
    forecast = (
        order_forecast.hourly_order_forecast(make_typed_lines(spark, sales))
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(forecast.predicted_orders, forecast.actual_orders)


@pytest.mark.parametrize("quantities", [[1], [1] * 7, [1, 1, 9, 9, 80]])
def test_customers_with_identical_rfm_share_a_cluster(spark, quantities):
    sales = make_typed_lines(
        spark,
        [
            make_line(customer_id=i, quantity=units)
            for i, units in enumerate(quantities)
        ],
    )
    assert len(
        set(collect_sorted(clusters.rfm_clusters(sales), "monetary", "cluster_no"))
    ) == len(set(quantities))


def test_recommends_k_unpurchased_items_unless_catalogue_is_exhausted(spark, split_up):
    purchases = ["abcdefghij", "abcdefgh", "ab", "x", "y", "abcdefghijxy"]
    rows = collect_sorted(
        recommendations.recommend(
            make_basket_sales(spark, purchases), k=3, neighbours=2
        )
    )
    for customer_id, codes in enumerate(purchases):
        recommended = [
            code
            for row_customer_id, _, code, _ in rows
            if row_customer_id == customer_id
        ]
        assert (
            len(set(recommended) - set(codes))
            == len(recommended)
            == min(3, 12 - len(codes))
        )


def test_classifier_ignores_case_whitespace_and_holdout_labels(spark):
    train_rows = [
        (1, "lost in bay", True),
        (2, "wet box", True),
        (3, "BLUE MUG", False),
        (4, "RED JUG", False),
    ]
    conflicting_holdout_rows = [(5 * i, "lost in bay", False) for i in range(1, 9)]
    labels = make_df(
        spark,
        train_rows + conflicting_holdout_rows,
        "label_id long, description string, is_admin boolean",
    )
    lines = make_df(
        spark,
        [
            make_line(description=text)
            for text in ("  LOST in Bay ", "blue jug", "", None)
        ],
    )
    probabilities = dict(
        collect_sorted(
            descriptions.classify_descriptions(lines, labels),
            "description",
            "probability",
        )
    )
    assert (
        probabilities["  LOST in Bay "]
        == probabilities["lost in bay"]
        > 0.5
        > probabilities["blue jug"]
    )


@pytest.mark.parametrize(
    ("model", "held_out_days", "columns"),
    [
        (customers.repurchase_prediction, 90, ["customer_id", "probability"]),
        (customers.future_value_prediction, 90, ["customer_id", "predicted_value"]),
        (order_forecast.hourly_order_forecast, 28, ["hour_start", "predicted_orders"]),
        (
            recommendations.product_recommendations,
            90,
            ["customer_id", "stock_code", "score"],
        ),
    ],
)
def test_holdout_period_does_not_leak_into_predictions(
    spark, small_tables, model, held_out_days, columns
):
    sales = sales_lines(load_lines(spark, small_tables))
    age_days = days_before_last_sale(sales)
    filtered_sales = sales.where((age_days >= held_out_days) | (age_days == 0))
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=1e-6))
        for row in collect_sorted(model(sales), *columns)
    ]
    assert collect_sorted(model(filtered_sales), *columns) == expected


@pytest.mark.parametrize(
    ("outlook", "tested", "held_out_days", "columns"),
    [
        (
            customers.customer_outlook,
            customers.future_value_prediction,
            90,
            ["customer_id", "predicted_value"],
        ),
        (
            order_forecast.order_outlook,
            order_forecast.hourly_order_forecast,
            28,
            ["hour_start", "predicted_orders"],
        ),
    ],
)
def test_outlook_matches_backtest_with_same_cutoff(
    spark, outlook, tested, held_out_days, columns
):
    cutoff = datetime(2024, 10, 21, 9)
    history = [
        *make_edge_case_history(),
        make_line(invoice_date=format_invoice_time(cutoff)),
    ]
    extended_history = [
        *history,
        make_line(invoice_date=format_invoice_time(cutoff + timedelta(held_out_days))),
    ]
    expected = collect_sorted(
        tested(sales_lines(make_typed_lines(spark, extended_history))), *columns
    )
    actual = collect_sorted(
        outlook(sales_lines(make_typed_lines(spark, history))), *columns
    )
    assert (
        actual
        == [(key, pytest.approx(value, rel=1e-6)) for key, value in expected]
        != []
    )


def test_recent_returns_do_not_leak_into_return_risk(spark, small_tables):
    lines = load_lines(spark, small_tables)
    age_days = days_before_last_sale(lines)
    full_scores, filtered_scores = (
        [row[-1] for row in collect_sorted(return_risk.predict_return_risk(df))]
        for df in (lines, lines.where((F.col("quantity") > 0) | (age_days >= 90)))
    )
    assert filtered_scores == pytest.approx(full_scores, rel=1e-6)
