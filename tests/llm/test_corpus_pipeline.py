"""Tests for each pipeline stage, using a synthetic corpus with a placeholder toxic word and a fake password."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tapledger.llm.frames import stored
from tapledger.llm.pieces import decode_pieces
from tapledger.llm.tables import load_default_piece_model
from tests.llm.corpus import generate_text, table

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, secrets string"


def write_corpus(
    spark,
    data_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None, "own", "own")
        for doc_id, text in texts
    ]
    table(spark, rows, CORPUS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 40) + " dweeb" * 3 * (doc_id < 30)
        for doc_id in range(90)
    }
    texts |= {
        100: texts[40],
        101: texts[41] + " more",
        102: f"{generate_text(102, 30)} {generate_text(999, 20)}",
    }
    texts |= {103: "my password = 'made-up' here", 104: None, 105: "", None: "no id"}
    texts[106] = (generate_text(106, 100) + "\n") * 900
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(90)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (50, texts[50])],
        labels,
        [(1, generate_text(999, 20))],
    )

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert list(removed_ids.values()) == [set(range(30)), {100, 101}, {102}, set()]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(rows_by_id) and {
        (row.score, row.secrets) for row in rows_by_id.values()
    } == {("own", "own")}
    assert (rows_by_id[103].text, rows_by_id[103].n_chars) == (
        "my password = '[SECRET]' here",
        29,
    )
    assert all(
        row.text == texts[doc_id] for doc_id, row in rows_by_id.items() if doc_id != 103
    )

    decoded = decode_pieces(
        corpus_pipeline.encode(spark, docs, data_dir), load_default_piece_model()
    )
    assert {row.doc_id: row.decoded for row in decoded.collect()} == {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    }


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_full_corpus_retains_most_documents(spark, small_data):
    total = spark.read.parquet(f"{small_data}/documents.parquet").count()
    assert corpus_pipeline.run(spark, small_data).filter(
        "n_pieces > 0"
    ).count() / total == pytest.approx(0.8, abs=0.15)
