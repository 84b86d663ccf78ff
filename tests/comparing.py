"""Helpers for comparing Spark results with DuckDB and inspecting physical plans."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors can't change the order."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, in any row order. Return the row count."""
    actual = df.toArrow()
    expected = connect(tables_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def max_shuffle_size(df: DataFrame, schema_substring: str = "") -> int:
    """Execute ``df`` and return the maximum number of records written by a single shuffle.

    Only shuffles whose schema contains ``schema_substring`` (a column name or type) are considered.
    """
    df.collect()
    shuffles = [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]
    matching = [
        node for node in shuffles if schema_substring in node.schema().catalogString()
    ]
    return max(
        (node.metrics().apply("shuffleRecordsWritten").value() for node in matching),
        default=0,
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", physical_plan(df)
    )


def check_concurrently(check: Callable, cases: Iterable) -> None:
    """Check cases concurrently and report all failures. A single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = [(case, pool.submit(check, case)) for case in cases]
    failures = []
    for case, future in futures:
        if error := future.exception():
            error.add_note(f"in the case {case}")
            failures.append(error)
    if failures:
        raise ExceptionGroup("some cases failed", failures)
