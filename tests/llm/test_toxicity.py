"""Tests that the factorization machine learns term weights and pairwise interactions, using held-out texts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from issuetrail.llm.queries import toxicity_scores
from issuetrail.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_forward_pass_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    values = rng.random(4)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    model = FactorizationMachine(
        np.arange(4), values, np.array([0.3]), weights, factors
    )
    pairwise_sum = sum(
        values[i] * values[j] * factors[i] @ factors[j]
        for i in range(4)
        for j in range(i)
    )
    logits = np.array([0.3, 0.3 + values @ weights + pairwise_sum])
    scores = model.forward(np.ones(4, int), np.arange(4), 2)[0]
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_interactions_when_no_single_term_is_predictive(spark):
    # Each synthetic slur is toxic with one synthetic group and harmless with the other.
    rng, rows, labels = random.Random(0), [], []
    for i in range(2_400):
        slur, group = rng.randrange(2), rng.randrange(2)
        text = f"{['Blorp', 'snarg'][slur]}! {random_text(i, 8, 40)} {['zibs', 'vorns'][group]}"
        rows.append((i, text))
        labels.append((i, int(slur == group)))
    docs = make_documents(spark, rows)
    train_labels = spark.createDataFrame(labels[:2_000], LABELS_SCHEMA)
    scores = dict(score_toxicity(docs, fit_toxicity(docs, train_labels)).collect())
    assert np.mean([(scores[i] >= 0.5) == toxic for i, toxic in labels[2_000:]]) > 0.95


def test_learns_term_frequency_when_presence_is_not_predictive(spark):
    # Non-toxic texts contain a synthetic word once; toxic texts contain several variants of it.
    def make_text(i):
        variants = [f"snargl{i}x{n}" for n in range(3 if i % 4 == 0 else 1)]
        return " ".join([random_text(i, 20), *variants])

    docs = make_documents(spark, [(i, make_text(i)) for i in range(500)])
    train_labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA
    )
    scores = score_toxicity(
        docs.where("doc_id >= 400"), fit_toxicity(docs, train_labels)
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(400, 500, 4))


def test_handles_edge_case_rows_and_capped_training_sample(spark):
    # The slur is synthetic.
    rows = [(i, random_text(i, 30) + " blorp" * (i % 4 == 0)) for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [(0, 0), (None, 1), (1_000, None), (9_999, 1)]
    rows += [*make_edge_case_rows(), (500, random_text(0, 100_000) + " BLORP.")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    model = fit_toxicity(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingConfig(max_examples=150),
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        *range(0, 400, 4),
        500,
    }


def test_predicts_non_toxic_without_training_labels(spark):
    model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert score_toxicity(make_documents(spark, [(1, "a")]), model).first().score < 0.5


def test_held_out_accuracy_on_sample(spark, samples):
    corpus_dir = samples / "sf0.1"
    scores = toxicity_scores(spark, str(corpus_dir)).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(corpus_dir / "labels.parquet").to_pandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
