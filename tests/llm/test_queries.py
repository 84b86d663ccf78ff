"""Shared checks for corpus queries: row preservation, scalable plans and parity with the reference SQL."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import (
    assert_matches_sql,
    assert_scalable_plan,
    physical_plan,
    check_concurrently,
)
from tillroll.llm import queries
from tillroll.queries.inputs import load

SQL_BY_QUERY = {
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
}
ROW_WISE_QUERIES = {
    queries.document_languages: "documents",
    queries.page_texts: "pages",
    queries.toxicity_scores: "documents",
    queries.source_mixture: "documents",
    queries.leaked_secrets: "documents",
}


@pytest.fixture(autouse=True)
def keyed_joins_only(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


@pytest.mark.parametrize("folder", ["medium_tables", "odd_corpus", "empty_corpus"])
def test_queries_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_concurrently(
        lambda query: assert_matches_sql(
            query(spark, data_dir), SQL_BY_QUERY[query], data_dir
        ),
        SQL_BY_QUERY,
    )


def test_results_are_correct_after_shuffle_output_loss(
    spark, split_up, small_tables, losing_shuffles
):
    check_concurrently(
        lambda query: assert_matches_sql(
            query(spark, small_tables), SQL_BY_QUERY[query], small_tables
        ),
        SQL_BY_QUERY,
    )


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_row_wise_queries_return_one_row_per_input_row(
    spark, split_up, request, folder
):
    data_dir = request.getfixturevalue(folder)

    def assert_ids_preserved(query) -> None:
        actual_ids, expected_ids = (
            [row[0] for row in df.collect()]
            for df in (query(spark, data_dir), inputs[query])
        )
        assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str)

    inputs = {
        query: load(spark, data_dir, name) for query, name in ROW_WISE_QUERIES.items()
    }
    check_concurrently(assert_ids_preserved, ROW_WISE_QUERIES)


def test_mixing_uses_no_python_udfs(spark, small_tables, checked_plans):
    assert_scalable_plan(queries.source_mixture(spark, small_tables))
    assert_scalable_plan(queries.sample_mixture(load(spark, small_tables, "documents")))
