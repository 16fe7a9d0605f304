"""Test that each pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

import corpus_pipeline
from smeltlake.llm.runtime import materialize
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    make_dirty_documents,
)
from tests.llm.test_packing import assert_packed
from tests.support import records

QUESTION = generate_text(1001, 20)
PASSAGE = generate_text(1002, 60)


def write_corpus(docs: DataFrame, data_dir: Path) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_small_df(
        docs.sparkSession, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100 + 40 * doc_id) for doc_id in range(60)}
    low_quality = dict(
        enumerate(
            [
                generate_text(61, 200).replace(" ", "### "),
                "buy now " * 100,
                *EDGE_CASE_TEXTS,
            ],
            100,
        )
    )
    duplicates = {200: clean[10], 201: f"{clean[11]} more"}
    with_passage = {
        doc_id: f"{generate_text(doc_id, 150)}{separator}{PASSAGE}"
        for doc_id, separator in ((300, " "), (301, "\n"))
    }
    contaminated = {400: f"{generate_text(400, 150)} {QUESTION}"}
    without_passage = {
        doc_id: text.removesuffix(PASSAGE) for doc_id, text in with_passage.items()
    }
    expected = [
        clean | duplicates | with_passage | contaminated,
        clean | with_passage | contaminated,
        clean | without_passage | contaminated,
    ]

    data_dir = write_corpus(
        make_dirty_documents(corpus(spark, expected[0] | low_quality)), tmp_path
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), texts in zip(
        corpus_pipeline.STAGES, [*expected, clean | without_passage]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert {
            doc_id: row["text"] for doc_id, row in collect_by_doc_id(docs).items()
        } == texts
    assert_packed(
        records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)),
        clean | without_passage,
        4096,
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(corpus(spark, {}), tmp_path))
    assert packed_df.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
