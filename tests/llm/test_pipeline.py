"""Tests for the corpus pipeline on a synthetic corpus that exercises every stage."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.comparison import collect_sorted_rows
from tests.llm.builders import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, make_random_text


def write_corpus(data_dir: Path, rows: list[tuple], benchmark_text: str) -> str:
    passthrough_values = ["own"] * len(CONFLICTING_COLUMNS)
    table = make_arrow_table(
        [(*row, *passthrough_values) for row in rows],
        DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    )
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(
            [(1, benchmark_text)], {"item_id": "bigint", "text": "string"}
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: f"{make_random_text(rng, 40)}.\n\n{make_random_text(rng, 40)}"
        for doc_id in range(30)
    }
    benchmark_text = make_random_text(rng, 16)
    unique_suffix = make_random_text(rng, 30)
    dirty_texts = {
        100: "12 34 56",
        101: None,
        102: clean_texts[0].upper(),
        103: f"{clean_texts[1]}\n{unique_suffix}",
        104: f"{make_random_text(rng, 30)} {benchmark_text} {make_random_text(rng, 30)}",
    }
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    clean_texts[None] = make_random_text(rng, 50)
    rows += [rows[2], (None, clean_texts[None], None, None, None)]

    mixed_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, benchmark_text)
    ).collect()
    assert {row.doc_id: row.text for row in mixed_rows} == clean_texts | {
        103: unique_suffix
    }
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert all(
        row.n_chars == len(row.text) for row in mixed_rows if row.doc_id is not None
    )
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {"own"}
    assert abs(sum(row.size for row in mixed_rows) - 1.5 * (30 * 80 + 50 + 30)) <= 40


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("near_dedup", [None, 1, 2, 4]),
        ("substring_dedup", [None, 1, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 1, 2, 3, 4]),
        ("source_mix", [None, None, 1, 1, 1, 1, 4]),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, stage, kept_ids):
    rng = random.Random(2)
    rows = [
        *[(1, make_random_text(rng, 80), "north", "books", 0)] * 2,
        (2, None, "north", "books", None),
        (3, "", None, "books", 0),
        (4, make_random_text(rng, 50_000), "north", "web", 0),
        (None, make_random_text(rng, 80), None, None, None),
    ]
    data_dir = write_corpus(tmp_path, rows, "an item that no text holds")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    rows_by_id = {row[0]: row for row in collect_sorted_rows(docs_df)}
    assert [row[: len(docs_df.columns)] for row in collect_sorted_rows(result_df)] == [
        rows_by_id[doc_id] for doc_id in kept_ids
    ]
    assert result_df.columns == docs_df.columns or stage == "source_mix"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "item")).collect() == []
    )
