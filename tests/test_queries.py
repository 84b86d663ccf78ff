"""Test that every named query matches its reference SQL on typical, edge-case and empty tables."""

from inspect import getmodule

import pytest

from tests.comparing import assert_matches_sql, assert_scalable_plan, check_concurrently
from tillroll.queries import named_queries

QUERIES = named_queries()
SQL_BY_QUERY = {
    name: getattr(getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_BY_QUERY.items() if statement]
QUERIES_WITHOUT_SQL = [
    name for name, statement in SQL_BY_QUERY.items() if not statement
]


def parametrize_by_module(names: list[str]):
    """Parametrise a test with one list of query names per module."""
    names_by_module = {}
    for name in names:
        names_by_module.setdefault(
            QUERIES[name].__module__.rpartition(".")[2], []
        ).append(name)
    return pytest.mark.parametrize(
        "names", list(names_by_module.values()), ids=list(names_by_module)
    )


@parametrize_by_module(QUERIES_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, small_tables, checked_plans, names):
    def check_query(name: str) -> None:
        result = QUERIES[name](spark, small_tables)
        assert_scalable_plan(result)
        assert_matches_sql(result, SQL_BY_QUERY[name], small_tables)

    check_concurrently(check_query, names)


@parametrize_by_module(QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, split_up, odd_tables, names
):
    def check_query(name: str) -> None:
        assert (
            assert_matches_sql(
                QUERIES[name](spark, odd_tables), SQL_BY_QUERY[name], odd_tables
            )
            > 0
        )

    check_concurrently(check_query, names)


@parametrize_by_module(QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, names):
    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, empty_tables), SQL_BY_QUERY[name], empty_tables
        )

    check_concurrently(check_query, names)


@parametrize_by_module(QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(
    spark, empty_tables, names
):
    def check_query(name: str) -> None:
        assert QUERIES[name](spark, empty_tables).collect() == []

    check_concurrently(check_query, names)
