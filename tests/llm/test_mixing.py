"""Tests that the mixing exponent meets its targets and sampling follows the source weights."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from issuetrail.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm.corpora import (
    make_documents,
    random_text,
    sort_rows,
    with_conflicting_columns,
)

SOURCE_SIZES = {"web": 600, "books": 80, "": 30, None: 10}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [(i, random_text(i, 5 + i % 11), source) for i, source in enumerate(sources)]
    rows += [(-1, None, "web"), (-2, " ", "blank"), (None, "no id", "books"), rows[-1]]
    return with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "epoch", F.lit("replaced")
    )


def test_exponent_achieves_target_entropy(docs):
    source_weights = compute_source_weights(
        docs, MixtureConfig(target_entropy=0.8, max_epochs=100)
    ).collect()
    assert {row.source for row in source_weights} == SOURCE_SIZES.keys()
    masses = [row.n_tokens**row.exponent for row in source_weights]
    assert [row.weight for row in source_weights] == pytest.approx(
        [mass / sum(masses) for mass in masses]
    )
    entropy = -sum(row.weight * log(row.weight) for row in source_weights)
    assert entropy / log(len(source_weights)) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    source_weights = compute_source_weights(
        docs, MixtureConfig(target_entropy=1, max_epochs=2.5)
    ).collect()
    assert 2.49 < max(row.budget / row.n_tokens for row in source_weights) <= 2.5


def test_rejects_infeasible_budget(docs):
    with pytest.raises(ValueError, match="epochs"):
        compute_source_weights(docs, MixtureConfig(budget=10**6))


def test_each_source_fills_its_budget_epoch_by_epoch(docs):
    mixture = mix_sources(docs)
    assert set(mixture.columns) == {
        *docs.columns,
        "n_tokens",
        "source_weight",
        "mix_position",
    }
    sampled_rows = sorted(mixture.collect(), key=lambda row: row.mix_position)
    for allocation in compute_source_weights(docs).collect():
        source_rows = [row for row in sampled_rows if row.source == allocation.source]
        tokens_used = 0
        for row in source_rows:
            assert row.mix_position == pytest.approx(tokens_used / allocation.budget)
            assert (row.epoch, row.block) == (
                tokens_used // allocation.n_tokens,
                "block",
            )
            tokens_used += len(row.text.split())
        assert 0 <= tokens_used - allocation.budget < source_rows[-1].n_tokens
    ids_by_epoch = [
        [r.doc_id for r in sampled_rows if r.source is None and r.epoch == e]
        for e in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and Counter(ids_by_epoch[0]) == Counter(
        ids_by_epoch[1]
    )
    assert len(ids_by_epoch[0]) == SOURCE_SIZES[None] + 1
    assert sort_rows(mix_sources(docs.repartition(5)).collect()) == sort_rows(
        sampled_rows
    )


def test_single_source_is_sampled_once_without_python_udfs(spark):
    docs = make_documents(
        spark,
        [(1, "a", "only"), (2, random_text(0, 200_000), "only"), (3, "a", "only")],
    )
    mixture = mix_sources(docs, tokens=F.col("n_chars"))
    assert sort_rows(mixture.select("doc_id", "epoch").collect()) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    plan = mixture._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
