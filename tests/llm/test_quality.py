"""Tests for quality metrics and the policies and ablations derived from the failure bitmask."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from issuetrail.llm import quality
from issuetrail.llm.queries import quality_verdicts
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sort_rows,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# Synthetic texts mapped to the quality rules each one should fail.
CASES = {
    random_text(1, 50): [],
    random_text(2, 49): ["too_short"],
    random_text(3, 60).replace(" ", " | "): ["many_symbols"],
    random_text(4, 60).upper(): ["mostly_capitals"],
    random_text(5, 30).upper(): ["too_short", "mostly_capitals"],
    f"{random_text(6, 25)} {random_text(7, 50)} {random_text(6, 25)}": ["some_repeats"],
    f"{random_text(6, 26)} {random_text(7, 50)} {random_text(6, 26)}": [
        "some_repeats",
        "mostly_repeats",
    ],
    " ".join(map(str, range(1_000, 1_060))): ["mostly_digits"],
}


def brute_force(doc_id, text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        c in "#*$%&|<>" for c in text or ""
    )
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture
def cases(spark):
    return with_conflicting_columns(make_documents(spark, list(enumerate(CASES))))


def test_metrics_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (i, random_text(i, i, 3).replace("a ", "#\n")) for i in range(60)
    ]
    rows += [
        (70, "a\n\n \na\na \n \na\r\na"),
        (71, "x x x x"),
        (72, random_text(0, 40_000, 30)),
    ]
    metrics = quality.compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert sort_rows(metrics.select(METRIC_COLUMNS).collect()) == sort_rows(
        brute_force(*r) for r in rows
    )


def test_failure_bits_and_policies(cases):
    metrics = quality.compute_quality_metrics(cases).orderBy("doc_id")
    assert [row.failure_bits for row in metrics.collect()] == [
        *map(quality.mask_of, CASES.values())
    ]
    ids_by_policy = {
        quality.BASE_POLICY: [0, 2, 3, 5, 7],
        quality.STANDARD_POLICY: [0, 5],
        quality.STRICT_POLICY: [0],
    }
    for policy, expected_ids in ids_by_policy.items():
        filtered_docs = (
            quality.apply_policy(metrics, policy)
            .where("kept")
            .select("doc_id", "policy")
        )
        assert sort_rows(filtered_docs.collect()) == [
            (doc_id, policy.version) for doc_id in expected_ids
        ]


def test_rule_ablations(cases):
    ablations = quality.compute_rule_ablations(quality.compute_quality_metrics(cases))
    report = {row.rule: row for row in ablations.collect()}
    assert report.keys() == quality.RULES.keys()
    combined_mask = quality.mask_of(["too_short", "mostly_capitals"])
    assert report["too_short"][2:] == (True, 2, 1, 49, combined_mask)
    assert report["some_repeats"][2:6] == (False, 2, 1, 100)
    assert report["too_long"][2:] == (False, 0, 0, 0, 0)


def test_filter_preserves_columns_and_computes_metrics_once_without_python_udfs(cases):
    filtered_docs = quality.filter_by_quality(cases)
    assert sort_rows(filtered_docs.collect()) == sort_rows(
        cases.where("doc_id IN (0, 5)").collect()
    )
    plan = filtered_docs._jdf.queryExecution().sparkPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("sort_array") == 1
    )


def test_quality_verdicts_match_labels_on_sample(spark, sample):
    verdicts = quality_verdicts(spark, sample).toArrow().to_pandas()
    assert not (verdicts.kept & verdicts.base_failed).any()
    labelled = verdicts[verdicts.n_words >= 50].merge(
        pq.read_table(f"{sample}/labels.parquet").to_pandas()
    )
    assert (labelled.kept == labelled.quality).mean() >= 0.97
