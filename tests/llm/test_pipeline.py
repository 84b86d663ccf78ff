"""End-to-end pipeline tests on synthetic, edge-case and empty corpora."""

import pytest

import corpus_pipeline
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tillroll.sources.scratch import materialize


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {1000 + i: random_text(i, 150) for i in range(300)}
    # "zork" is a synthetic toxic term, learned from the labels of the first 40 toxic documents.
    toxic = {
        i: f"{random_text(i, 50)} zork {random_text(i + 50, 9)} zork"
        for i in range(2001, 2051)
    }
    exact_duplicates = {500 + i: clean[1000] for i in range(30)}
    near_duplicates = {
        3000 + i: replace_random_words(clean[1001 + i % 3], i, 2) for i in range(9)
    }
    texts = clean | toxic | exact_duplicates | near_duplicates
    rows = [
        (doc_id, text, "en", "web" if doc_id % 10 else "books")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in texts if doc_id <= 2040]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs, removed_ids = (
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, docs, str(tmp_path)))
        assert filtered.columns == docs.columns and set(
            collect_sorted(filtered)
        ) <= set(collect_sorted(docs))
        removed_ids[name], docs = {
            row[0] for row in set(collect_sorted(docs)) - set(collect_sorted(filtered))
        }, filtered
    assert [
        removed_ids[name] for name in ("toxicity", "exact_dedup", "near_dedup")
    ] == [set(toxic), set(exact_duplicates), set(near_duplicates)]
    assert 120 < len(removed_ids["mixing"]) < 180 and all(
        doc_id % 10 for doc_id in removed_ids["mixing"]
    )
    assert collect_sorted(pack(spark, docs, str(tmp_path)), "doc_id") == collect_sorted(
        docs, "doc_id"
    )


@pytest.mark.parametrize(
    ("folder", "has_rows"), [("odd_corpus", True), ("empty_corpus", False)]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, folder, has_rows):
    packed = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    doc_ids = {row.doc_id for row in packed.collect()}
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert bool(doc_ids) == has_rows and doc_ids <= {row[0] for row in edge_case_rows()}
