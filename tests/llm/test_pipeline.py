"""Test that each corpus pipeline stage has its intended effect and handles edge-case rows."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.made_up_corpus import collect_by_id, documents, generate_text
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.staging import stage

CLEAN_TEXTS = {doc_id: generate_text(80, doc_id) for doc_id in range(20)}
LOW_QUALITY_TEXTS = {
    100 + i: generate_text(80, 100 + i).replace(" ", "$$$ ") for i in range(10)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: CLEAN_TEXTS[2] + "!\n" + generate_text(50, 201),
    202: generate_text(3000, 202),
    203: "ba de " + generate_text(3000, 202),
    204: generate_text(40, 204) + " " + generate_text(20, 999),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write synthetic documents with one case per stage, plus their labels and a benchmark."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS), 0)
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id != 100
    ]
    tables = {
        "documents": documents(spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS),
        "labels": create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, generate_text(20, 999))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(stage_fn(spark, docs, folder), "kept")
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            collect_by_id(docs).keys() - collect_by_id(filtered_df).keys()
        )
        docs = filtered_df
    assert dropped_ids == [set(LOW_QUALITY_TEXTS), {200}, {203}, {204}]
    assert collect_by_id(docs)[201][1:] == (
        generate_text(50, 201),
        "en",
        "web",
        len(generate_text(50, 201)),
    )


def test_run_packs_remaining_documents_and_cleans_up_intermediates(spark, folder):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("tillstar-*"))
    assert set(
        collect_by_id(corpus_pipeline.run(spark, folder).where("piece = 0"))
    ) == {*CLEAN_TEXTS, 201, 202}
    assert len(set(scratch_dir.glob("tillstar-*")) - existing_paths) == 1


@pytest.mark.parametrize(
    ("name", "apply"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_documents(spark, odd, folder, name, apply):
    result = apply(spark, odd, folder)
    if name == "best_fit_packing":
        result = result.where("piece = 0")
    else:
        assert result.dtypes == odd.dtypes
    assert {-(2**63), 9, 2**63 - 1} <= set(collect_by_id(result))
    assert apply(spark, odd.limit(0), folder).collect() == []
