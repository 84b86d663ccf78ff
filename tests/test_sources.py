"""Test the readers, writers and scratch directory."""

import csv
import gzip
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import make_df, collect_sorted, session_settings
from tests.odd_tables import make_edge_case_history
from tillroll.functions.csv_fields import HEADER
from tillroll.sources.csv_exports import read_csv, read_export_lines, read_exports
from tillroll.sources.invoices import read_transactions
from tillroll.sources.scratch import materialize, scratch_scope, get_checkpoint_dir


def test_csv_round_trip(spark, tmp_path):
    rows = [
        row
        for row in make_edge_case_history()
        if "\n" not in (row["invoice_date"] or "")
    ]
    for name, quoting, encoding in (
        ("a.csv", csv.QUOTE_MINIMAL, "utf-8"),
        ("b.csv", csv.QUOTE_ALL, "utf-8-sig"),
    ):
        with open(tmp_path / name, "w", newline="", encoding=encoding) as csv_file:
            csv_file.write(HEADER + "\r\n")
            csv.writer(csv_file, quoting=quoting).writerows(
                row.values() for row in rows
            )
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert collect_sorted(read_exports(spark, tmp_path)) == collect_sorted(
        make_df(spark, expected * 2)
    )


def test_preserves_leading_zeros_in_codes_and_parses_ids_as_integers(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n1,00123,"8"", RED",2,,1.2345,17850.0\n'.encode())
    )
    assert collect_sorted(read_exports(spark, tmp_path)) == [
        ("1", "00123", '8", RED', 2, None, Decimal("1.235"), 17850, None)
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 301))
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = collect_sorted(read_export_lines(spark, tmp_path))
    assert len(lines) == 600
    assert all(
        text == f"{file_name[-1]} {line_no}" for file_name, line_no, text in lines
    )


def local_path(uri: str) -> Path:
    return Path("/", uri.removeprefix("file:").lstrip("/"))


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer = local_path(materialize(spark.range(3)).inputFiles()[0])
    with scratch_scope(spark):
        inner = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner.exists() and inner.is_relative_to(
            local_path(get_checkpoint_dir(spark))
        )
    assert outer.exists() and not inner.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
