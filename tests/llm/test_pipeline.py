"""Tests that run the corpus pipeline stages in order on injected test cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from issuetrail.llm.documents import materialize_and_clean_shuffle
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

QUESTION = random_text(901, 25)
PASSAGE = random_text(902, 60)


@pytest.fixture
def corpus(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    rows = [
        (i, random_text(i + 100, 80), "web" if i % 9 else "books") for i in range(40)
    ]
    injected_texts = {
        50: random_text(50, 80).replace(" ", "### "),
        51: random_text(51, 3_000),
        52: random_text(51, 3_000) + " more",
        53: f"{random_text(53, 70)}\n{PASSAGE}",
        54: f"{PASSAGE}\n{random_text(54, 70)}",
        55: PASSAGE,
        56: f"{random_text(56, 70)} {QUESTION.title()}",
    }
    docs = with_conflicting_columns(
        make_documents(spark, rows + [*injected_texts.items()] + make_edge_case_rows())
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize_and_clean_shuffle(
            stage(spark, docs, corpus)
        )
        assert docs.dtypes == input_docs.dtypes
        id_counts = [
            Counter(i for (i,) in df.select("doc_id").collect())
            for df in (input_docs, docs)
        ]
        dropped_ids.append(id_counts[0] - id_counts[1])
    assert dropped_ids == [
        Counter([50, None, *range(1_000, 1_007)]),
        {52: 1, 1_020: 1},
        {55: 1},
        {56: 1},
    ]
    texts = dict(docs.select("doc_id", "text").collect())
    assert (texts[53], texts[54]) == (random_text(53, 70), random_text(54, 70))
    assert all(texts[doc_id] == text for doc_id, text, _ in rows)

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert mixture.filter("source = 'books'").count() == 4 * 5


def test_empty_corpus_yields_empty_output(spark, corpus):
    mixture = corpus_pipeline.run(spark, corpus)
    assert mixture.columns[:5] == DOCUMENTS_SCHEMA.names and mixture.collect() == []
