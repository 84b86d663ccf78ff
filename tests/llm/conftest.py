"""Fixtures for edge-case and empty corpus tables, all with extra columns to expose name collisions."""

import pyarrow.parquet as pq
import pytest

from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    with_conflicting_columns,
    edge_case_rows,
)


def _write_corpus(spark, output_dir, keep_rows: bool) -> str:
    docs = edge_case_rows()
    pages = [
        (doc_id, lang and f"http://{source}.example/a b", text)
        for doc_id, text, lang, source in docs
    ]
    labels = [(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (9, 0), (100, 1), (777, 0)]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "pages": (PAGES_SCHEMA, pages),
        "labels": ("doc_id long, toxic int", labels),
    }
    for name, (schema, rows) in tables.items():
        df = with_conflicting_columns(make_df(spark, rows if keep_rows else [], schema))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), keep_rows=True)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(
        spark, tmp_path_factory.mktemp("empty_corpus"), keep_rows=False
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA))
