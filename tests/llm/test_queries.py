"""Tests that corpus reports match their reference SQL. The edge-case corpus is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issuetrail.definitions import build_query
from issuetrail.llm import queries
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text
from tests.support.compare import assert_matches_sql

# SQL definition name -> (report function, report columns the SQL cannot or does not compute).
REPORTS = {
    "repeated_passages": (queries.repeated_passages, []),
    "count_probabilities": (queries.text_probabilities, ["score"]),
    "quality_measurements": (
        queries.quality_verdicts,
        ["kept", "failure_bits", "policy"],
    ),
    "benchmark_leaks": (queries.benchmark_leaks, ["longest_match"]),
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    passage = random_text(1, 40)
    item = random_text(2, 14)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "Ünï ÜNÏ ünï x İ 日本語 \U0001f600 a\x1cb\x85c d <#*$%&|>",
        "a line\na line\r\n\n\na line\n \n \n",
        " ".join(["again"] * 60),
        f"{passage}\t{item.upper()}, Why NOT?",
        f"{random_text(3, 20)} {passage} {item.rsplit(' ', 5)[0]}",
        item.replace(" ", "_"),
        *(random_text(i, 70, 4) for i in range(20)),
    ]
    items = {
        9: item,
        10: "why not",
        11: None,
        12: "?!",
        100: item,
        2: random_text(0, 30, 4),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, -3)]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    benchmark = pa.table({"item_id": list(items), "text": list(items.values())})
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, request, name, corpus):
    (report_fn, excluded_columns), corpus_dir = REPORTS[name], request.getfixturevalue(
        corpus
    )
    assert_matches_sql(
        report_fn(spark, corpus_dir).drop(*excluded_columns),
        corpus_dir,
        build_query(name),
    )
