"""Tests for seed-and-extend passage deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from issuetrail.llm.repeats import strip_duplicate_passages, deduplicate_passages
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(rows, ngram_size):
    word_lists = [(text or "").encode().split() for _, text in rows]
    ngrams = [
        [tuple(w[i : i + ngram_size]) for i in range(len(w) - ngram_size + 1)]
        for w in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, word_lists, ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        starts, ends = (
            [i for i in sorted(removed) if i + step not in removed] for step in (-1, 1)
        )
        yield doc_id, len(words), len(removed), remaining_words, [
            (a, b + 1) for a, b in zip(starts, ends)
        ]


def assert_matches_brute_force(spark, rows, ngram_size, seed_words):
    results = strip_duplicate_passages(
        with_conflicting_columns(make_documents(spark, rows)), ngram_size, seed_words
    ).collect()
    actual = [
        (
            doc.doc_id,
            n_words,
            n_removed,
            (doc.text or "").encode().split(),
            list(map(tuple, spans)),
        )
        for doc, n_words, n_removed, spans in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, ngram_size))


def test_matches_brute_force_at_length_threshold_with_edge_case_rows(spark):
    rows = make_edge_case_rows()
    for length in (34, 35, 36, 120):
        passage = random_text(length, length)
        padding_lengths = [(0, 9), (50, 0), (3, 70)]
        for i, (n_before, n_after) in enumerate(padding_lengths, 10 * length):
            rows.append(
                (i, f"{random_text(i, n_before)} {passage}\n{random_text(-i, n_after)}")
            )
    rows.append((1, f"{random_text(7, 40)} between {random_text(7, 40)}"))
    assert_matches_brute_force(spark, rows, 35, 12)


@pytest.mark.parametrize(("size", "seed_words", "n_distinct"), [(12, 3, 2), (5, 5, 6)])
def test_matches_brute_force_when_all_anchors_are_hot_keys(
    spark, no_broadcast, size, seed_words, n_distinct
):
    rng = random.Random(0)
    rows = [(i, random_text(i, rng.randrange(40), n_distinct)) for i in range(150)]
    assert_matches_brute_force(spark, rows, size, seed_words)


def test_deduplication_preserves_whitespace_schema_and_unaffected_rows(spark):
    rows = [
        (1, "a\tb\nX Y  Z c\n"),
        (2, " d X Y Z\n"),
        (3, "X Y Z"),
        (4, " e  f "),
        (5, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = deduplicate_passages(docs, 3, 2)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(
        deduplicated.select("doc_id", "text", "n_chars", "n_words").collect()
    ) == [
        (1, "a\tb\nc\n", 6, "n_words"),
        (2, " d", 2, "n_words"),
        (4, " e  f ", 6, "n_words"),
        (5, None, 0, "n_words"),
    ]


def test_rejects_seed_longer_than_min_passage_length(spark):
    with pytest.raises(ValueError):
        strip_duplicate_passages(make_documents(spark, []), 5, 6)
