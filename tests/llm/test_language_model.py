"""Tests for language model token counts, probability normalisation and held-out scores."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from issuetrail.llm.bilinear import Network, NetworkConfig
from issuetrail.llm.language_model import fit_language_model, score_texts
from issuetrail.llm.queries import text_probabilities
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

SMALL_SETTINGS = NetworkConfig(n_targets=20, n_near=10, n_far=5)


def split_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_network_probabilities_sum_to_one_in_every_context():
    network = Network.untrained(
        np.random.default_rng(0).dirichlet(np.ones(20)), SMALL_SETTINGS
    )
    network.weights[:] = np.random.default_rng(1).normal(0, 0.4, network.weights.shape)
    normalisers = network.log_normalisers()
    for context in ([], [3], [0, 0], [2, 7], [19, 12]):
        positions = np.arange(len(context) + 1)
        log_probs = [
            network.log_probabilities(
                np.array([*context, token]), positions, normalisers
            )[-1]
            for token in range(20)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("max_common_tokens", [1, 3_000])
def test_counts_are_exact_regardless_of_max_common_tokens(
    spark, no_broadcast, max_common_tokens
):
    train_rows = make_edge_case_rows() + [
        (i, random_text(i, 50, 30).title()) for i in range(40)
    ]
    rows = train_rows + [(50, f"never seen never {random_text(0, 9)}")]
    train_docs = with_conflicting_columns(make_documents(spark, train_rows))
    model = fit_language_model(train_docs, SMALL_SETTINGS, max_common_tokens)
    counts = Counter(token for _, text in train_rows for token in split_tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.common) <= max_common_tokens

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in split_tokens(text)]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return str(doc_id), len(token_counts), sum(map(bool, token_counts)), base_score

    scores = score_texts(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    actual = sorted((str(row.doc_id), *row[1:4]) for row in scores)
    expected = sorted(compute_expected_row(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert all(-np.inf < row.score < 0 for row in scores)


def test_learns_word_order(spark):
    cycle = "a b c d e f g h "
    model = fit_language_model(
        make_documents(spark, [(i, cycle * (100 + i)) for i in range(150)])
    )
    eval_docs = make_documents(spark, [(1, cycle * 5), (2, cycle[::-1] * 5)])
    forward_row, reversed_row = (
        score_texts(eval_docs, model).orderBy("doc_id").collect()
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(forward_row.base_score)
    )
    assert forward_row.score > forward_row.base_score / 2


def test_handles_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, []))
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert tuple(score_texts(make_documents(spark, [(1, "a")]), model).first()) == (
        1,
        2,
        0,
        0,
        0,
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    scores = text_probabilities(spark, sample).toArrow().to_pandas()
    assert (scores.train_tokens == scores[~scores.held_out].n_tokens.sum()).all()
    assert (
        scores[scores.held_out].score.sum() > scores[scores.held_out].base_score.sum()
    )
