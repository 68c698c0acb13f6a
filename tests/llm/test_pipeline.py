"""Test the pipeline on a synthetic corpus that exercises every stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tablecensus.llm.jobs import read_table
from tablecensus.sources.storage import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

PASSAGE = generate_text(99, 60)


@pytest.fixture(scope="module")
def corpus_dir(make_folder):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    texts |= {
        30: texts[0],
        31: apply_random_edits(texts[1], 1, 1),
        32: f"{generate_text(32, 120)}\n{PASSAGE}",
        33: f"{generate_text(33, 120)} {PASSAGE}",
        34: generate_text(34, 400).replace(" ", "### "),
        **{40 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[2], (None, generate_text(60, 150), "en", "a", None)]
    return make_folder(documents=rows, labels=[(doc_id, 1, 0) for doc_id in range(20)])


def test_resumes_interrupted_run_and_applies_every_stage(
    spark, corpus_dir, tmp_path, monkeypatch, plain_ids
):
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    chunks = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()

    commits = Store(spark, str(tmp_path)).commits
    assert [commit.label for commit in commits] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    filtered_rows, doc_dedup_rows, passage_dedup_rows, mixed_rows = (
        spark.read.parquet(f"{commit.path}/result").collect() for commit in commits[:4]
    )
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        [*range(34), 2, None]
    )
    assert Counter(row.doc_id for row in doc_dedup_rows) == Counter(
        [*range(30), 32, 33, None]
    )
    texts = {row.doc_id: row.text for row in passage_dedup_rows}
    assert texts == {row.doc_id: row.text for row in doc_dedup_rows} | {
        33: f"{generate_text(33, 120)} "
    }
    assert all(row.n_chars == len(row.text) for row in passage_dedup_rows) and set(
        mixed_rows
    ) <= set(passage_dedup_rows)
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts["a"] > 2 * source_counts["b"] > 2 * source_counts[None] > 0
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(
        row.doc_id for row in mixed_rows
    )
    assert all(
        np.frombuffer(chunk.ids, "<u4").tolist() == plain_ids(texts[chunk.doc_id])
        for chunk in chunks
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_schema(spark, corpus_dir, stage):
    documents_df = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    result_df = stage(spark, documents_df, corpus_dir)
    assert result_df.dtypes == documents_df.dtypes
    assert_clashing_columns_preserved(result_df)


def test_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
