"""Tests that approximate queries match the exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.building import collect_sorted
from tests.comparing import assert_matches_sql, connect
from tillroll.operators.estimates import active_customers
from tillroll.queries import estimates
from tillroll.queries.customers import RFM_METRICS_SQL
from tillroll.queries.shared_sql import BASE_CTES


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    return connect(data_dir).sql(BASE_CTES + statement).fetchall()


def roughly(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_peak_orders_is_within_tolerance(spark, tables):
    exact_rows = run_reference_sql(
        tables,
        """SELECT ['slot', 'weekday', 'hour'][grouping(day, hour) + 1], day, hour, count(DISTINCT invoice_no)
        FROM (SELECT dayofweek(invoice_ts) + 1 AS day, hour(invoice_ts) AS hour, invoice_no FROM dated_sales)
        WHERE invoice_no IS NOT NULL GROUP BY GROUPING SETS ((day, hour), (day), (hour)) ORDER BY ALL NULLS FIRST""",
    )
    assert collect_sorted(estimates.approx_peak_orders(spark, tables)) == [
        (*key, roughly(count)) for *key, count in exact_rows
    ]


def expected_active_counts(data_dir: str, *window_days: int) -> list[tuple]:
    count_exprs = ", ".join(
        f"count(DISTINCT customer_id) FILTER (day - invoice_ts::DATE < {days})"
        for days in window_days
    )
    exact_rows = run_reference_sql(
        data_dir,
        f"""SELECT day, {count_exprs} FROM (SELECT DISTINCT invoice_ts::DATE AS day FROM dated_sales)
        JOIN dated_sales ON invoice_ts::DATE BETWEEN day - {max(window_days)} AND day GROUP BY day ORDER BY day""",
    )
    return [(day, *map(roughly, counts)) for day, *counts in exact_rows]


def test_rfm_scores_approximate_quintiles_and_preserve_ties(spark, tables):
    result = estimates.approx_rfm_scores(spark, tables)
    assert_matches_sql(
        result.drop("r_score", "f_score", "m_score"), RFM_METRICS_SQL, tables
    )
    rows = result.collect()
    rank_tolerance = 0.001 * len(rows) + 1
    for ranked in (
        sorted(
            (-1 if row.recency is None else row.recency, row.r_score) for row in rows
        ),
        sorted((-row.frequency, row.f_score) for row in rows),
        sorted((-row.monetary, row.m_score) for row in rows),
    ):
        values, scores = zip(*ranked)
        assert list(scores) == sorted(scores)
        assert len(set(ranked)) == len(set(values))
        for value, score in ranked:
            min_rank, max_rank = bisect_left(values, value) + 1, bisect_right(
                values, value
            )
            min_score, max_score = (
                math.ceil(5 * rank / len(rows))
                for rank in (min_rank - rank_tolerance, max_rank + rank_tolerance)
            )
            assert max(min_score, 1) <= score <= min(max_score, 5)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    columns = {
        "aov": "customer_values.aov",
        "clv": "customer_values.clv",
        "cadence": "cadences.avg_cadence_days",
    }
    rows = collect_sorted(estimates.approx_value_percentiles(spark, tables))
    assert len(rows) == 21
    for metric, column in columns.items():
        statement = f"SELECT {column} AS value FROM {column.partition('.')[0]} WHERE value IS NOT NULL ORDER BY value"
        values = [value for (value,) in run_reference_sql(tables, statement)]
        for _, pct, amount in (row for row in rows if row[0] == metric):
            min_rank = bisect_left(values, amount * (1 - 1e-9)) + 1
            max_rank = bisect_right(values, amount * (1 + 1e-9))
            rank_tolerance = 0.001 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= len(values) * pct / 100
                <= max_rank + rank_tolerance
            )
